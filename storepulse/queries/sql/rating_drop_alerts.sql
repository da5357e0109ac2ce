WITH days AS (
    SELECT app_id, date, count(*) AS n, sum(score) AS stars
    FROM {{shared/dated_reviews}} WHERE score BETWEEN 1 AND 5 GROUP BY app_id, date
)
SELECT d.app_id, d.date, d.n AS day_reviews, d.stars / d.n AS day_mean, sum(b.n)::BIGINT AS base_reviews,
       sum(b.stars) / sum(b.n) AS base_mean
FROM days AS d JOIN days AS b ON b.app_id = d.app_id AND b.date BETWEEN d.date - 90 AND d.date - 1
GROUP BY d.app_id, d.date, d.n, d.stars
HAVING d.n >= 5 AND sum(b.n) >= 5 AND sum(b.stars) * d.n - d.stars * sum(b.n) >= sum(b.n) * d.n
