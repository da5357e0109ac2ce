SELECT app_id, count(*) AS rated_reviews, count(DISTINCT date) AS active_days, avg(score) AS mean_score,
       365 * regr_slope(score, date - DATE '2024-01-01') AS stars_per_year
FROM {{shared/dated_reviews}}
WHERE app_id IS NOT NULL AND score BETWEEN 1 AND 5
GROUP BY app_id
HAVING active_days >= 2
