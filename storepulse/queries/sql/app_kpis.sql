SELECT app_id, arg_min(app_name, seq) FILTER (app_name IS NOT NULL) AS app_name, count(*) AS reviews_count,
       round_even(coalesce(sum(score), 0) / count(*) * 10000, 0) / 10000 AS avg_rating,
       round_even(count(*) FILTER (score <= 2) / count(*) * 100 * 100, 0) / 100 AS low_rating_pct,
       strftime(min(at_dt), '%Y-%m-%d') AS first_review_date, strftime(max(at_dt), '%Y-%m-%d') AS last_review_date,
       try_cast(sum(thumbsUpCount) AS BIGINT) AS total_thumbs_up,
       round_even(sum(thumbsUpCount) / count(*) * 100, 0) / 100 AS avg_thumbs_up,
       list(thumbsUpCount ORDER BY thumbsUpCount)[count(*) // 2 + 1] AS median_thumbs_up,
       round_even(sum(content_length) / count(*) * 10, 0) / 10 AS avg_review_length,
       round_even(count(*) FILTER (content_length = 0) / count(*) * 100 * 100, 0) / 100 AS empty_review_pct,
       round_even(coalesce(stddev_pop(score), 0) * 1000, 0) / 1000 AS rating_std_dev,
       round_even(CASE WHEN min(at_dt) IS NULL THEN 0
                       WHEN date_sub('day', min(at_dt), max(at_dt)) = 0 THEN count(*)
                       ELSE count(*) / date_sub('day', min(at_dt), max(at_dt)) END * 100, 0) / 100 AS review_velocity
FROM {{prepare_reviews}}
GROUP BY app_id
