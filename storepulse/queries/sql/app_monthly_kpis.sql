WITH months AS (
    SELECT app_id, date_trunc('month', date) AS first_day, count(*) AS reviews_count, avg(stars) AS avg_rating,
           count(*) FILTER (score <= 2) / count(*) * 100 AS low_rating_pct,
           sum(coalesce(thumbs_up_count, 0))::BIGINT AS total_thumbs_up
    FROM {{shared/dated_reviews}} GROUP BY 1, 2
)
SELECT m.app_id, strftime(m.first_day, '%Y-%m') AS month, m.reviews_count, m.avg_rating, m.low_rating_pct,
       m.total_thumbs_up, coalesce(p.reviews_count, 0) AS prev_reviews_count, p.avg_rating AS prev_avg_rating
FROM months AS m
LEFT JOIN months AS p ON p.app_id IS NOT DISTINCT FROM m.app_id AND p.first_day + INTERVAL 1 MONTH = m.first_day
