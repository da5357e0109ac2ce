SELECT coalesce(strftime(ts, '%Y-%m'), 'undated') AS review_month, count(*) AS reviews_count,
       count(DISTINCT app_id) AS apps, count(DISTINCT review_id) AS distinct_reviews,
       count(*) FILTER (coalesce(app_id, '') = '') AS missing_app_id, count(*) FILTER (score IS NULL) AS missing_score,
       count(*) FILTER (score NOT BETWEEN 1 AND 5) AS bad_score, min(seq) AS first_seq, max(seq) AS last_seq
FROM {{shared/timed_reviews}}
GROUP BY 1
