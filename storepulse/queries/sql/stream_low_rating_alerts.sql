SELECT app_id, time_bucket(INTERVAL 6 HOURS, ts) - to_hours(hours_back) AS window_start, count(*) AS reviews_count,
       count(*) FILTER (score <= 2) AS low_reviews
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM {{shared/dated_reviews}} WHERE app_id IS NOT NULL)
GROUP BY 1, 2
HAVING low_reviews >= 5 AND 2 * low_reviews > reviews_count
