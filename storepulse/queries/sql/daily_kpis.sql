SELECT strftime(date, '%Y-%m-%d') AS date, count(*) AS daily_reviews,
       round_even(sum(stars) / count(*) * 10000, 0) / 10000 AS daily_avg_rating
FROM {{shared/dated_reviews}}
GROUP BY ALL
