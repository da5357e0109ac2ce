SELECT strftime(date, '%Y-%m-%d') AS date, count(*) AS daily_reviews,
       round_even(sum(stars) / count(*) * 10000, 0) / 10000 AS daily_avg_rating,
       nullif(count(*) FILTER (is_published), 0) AS old_reviews,
       round_even(sum(stars) FILTER (is_published) / old_reviews * 10000, 0) / 10000 AS old_avg_rating,
       CASE WHEN bool_and(is_published) THEN 'untouched' WHEN bool_or(is_published) THEN 'restated'
            ELSE 'new' END AS change
FROM (SELECT *, collected_at < (SELECT date_trunc('month', max(collected_at)) FROM app_reviews) AS is_published
      FROM {{shared/dated_reviews}})
GROUP BY 1
