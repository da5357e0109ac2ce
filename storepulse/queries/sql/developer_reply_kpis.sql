SELECT developer, count(*) AS reviews_count, count(replied_at) / count(*) * 100 AS reply_pct,
       avg((replied_at IS NOT NULL)::INT) FILTER (r.score <= 2) * 100 AS low_reply_pct,
       list(wait ORDER BY wait NULLS LAST)[count(wait) // 2 + 1] AS median_wait_seconds
FROM (SELECT *, CASE WHEN replied_at >= ts THEN date_sub('second', ts, replied_at) END AS wait
      FROM {{shared/timed_reviews}}) AS r
JOIN {{shared/last_listings}} USING (app_id)
WHERE developer IS NOT NULL
GROUP BY developer
