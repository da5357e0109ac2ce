WITH low AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY app_id ORDER BY ts) + INTERVAL 3 HOURS AS starts_run
    FROM {{shared/dated_reviews}} WHERE app_id IS NOT NULL AND score <= 2
)
SELECT app_id, min(ts) AS first_at, max(ts) AS last_at, count(*) AS low_reviews,
       sum(coalesce(thumbs_up_count, 0))::BIGINT AS total_thumbs_up
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY app_id ORDER BY ts) AS run FROM low)
GROUP BY app_id, run
HAVING count(*) >= 3
