WITH apps AS (
    SELECT app_id, list(score) AS scores
    FROM app_reviews WHERE app_id IS NOT NULL AND score BETWEEN 1 AND 5 GROUP BY app_id
), store AS (
    SELECT app_id, histogram FROM {{shared/last_listings}}
    WHERE len(histogram) = 5 AND list_count(histogram) = 5 AND list_min(histogram) >= 0 AND list_sum(histogram) > 0
)
SELECT app_id, stars, len(list_filter(scores, lambda score: score = stars)) AS reviews_count,
       len(list_filter(scores, lambda score: score = stars)) / len(scores) * 100 AS review_pct,
       histogram[stars] AS store_count, histogram[stars] / list_sum(histogram) * 100 AS store_pct
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stars FROM apps) LEFT JOIN store USING (app_id)
