SELECT app_id, app_version, count(*) AS rated_reviews, avg(score) AS mean_score,
       count(*) FILTER (score <= 2) / count(*) * 100 AS low_rating_pct,
       lag(app_version) OVER releases AS prev_version, lag(avg(score)) OVER releases AS prev_mean_score
FROM app_reviews
WHERE app_id IS NOT NULL AND score BETWEEN 1 AND 5 AND regexp_full_match(app_version, '\d{1,9}\.\d{1,9}\.\d{1,9}')
GROUP BY app_id, app_version
WINDOW releases AS (PARTITION BY app_id ORDER BY string_split(app_version, '.')::INT[], app_version)
