SELECT DISTINCT app_id, date, count(*) OVER (PARTITION BY app_id, date) AS daily_reviews,
       count(*) OVER recent AS reviews_30d, sum(stars) OVER recent / count(*) OVER recent AS avg_rating_30d,
       count(*) OVER lifetime AS reviews_to_date,
       sum(stars) OVER lifetime / count(*) OVER lifetime AS avg_rating_to_date
FROM {{shared/dated_reviews}}
WINDOW recent AS (PARTITION BY app_id ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW),
       lifetime AS (PARTITION BY app_id ORDER BY date)
