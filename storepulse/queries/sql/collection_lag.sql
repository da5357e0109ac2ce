WITH first_sightings AS (
    SELECT strftime(ts, '%Y-%m') AS month, greatest(date_sub('hour', ts, collected_at), 0) AS lag_hours
    FROM {{shared/dated_reviews}}
    QUALIFY review_id IS NULL OR row_number() OVER (PARTITION BY review_id, ts ORDER BY collected_at) = 1
)
SELECT month, count(*) AS reviews, avg((lag_hours < 24)::INT) * 100 AS within_1d_pct,
       avg((lag_hours < 7 * 24)::INT) * 100 AS within_7d_pct, avg((lag_hours < 30 * 24)::INT) * 100 AS within_30d_pct,
       max(lag_hours) AS max_lag_hours, list(lag_hours ORDER BY lag_hours)[count(*) // 2 + 1] AS median_lag_hours
FROM first_sightings
GROUP BY month
