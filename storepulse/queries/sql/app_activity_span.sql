SELECT app_id, count(at_dt) AS dated_reviews, min(at_dt) AS first_at, max(at_dt) AS last_at,
       date_sub('day', min(at_dt), max(at_dt)) AS days_active,
       max(date_sub('day', coalesce(previous, at_dt), at_dt)) AS longest_gap_days
FROM (SELECT *, lag(at_dt) OVER (PARTITION BY app_id ORDER BY at_dt) AS previous FROM {{prepare_reviews}})
GROUP BY app_id
