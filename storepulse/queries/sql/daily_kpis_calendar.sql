WITH days AS (SELECT date, count(*) AS n, sum(stars) AS stars FROM {{shared/dated_reviews}} GROUP BY date),
     calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days)
SELECT date, coalesce(n, 0) AS daily_reviews,
       coalesce(sum(n) OVER one_week, 0)::BIGINT AS reviews_7d,
       sum(stars) OVER one_week / sum(n) OVER one_week AS avg_rating_7d,
       coalesce(sum(n) OVER four_weeks, 0)::BIGINT AS reviews_28d,
       sum(stars) OVER four_weeks / sum(n) OVER four_weeks AS avg_rating_28d
FROM calendar LEFT JOIN days USING (date)
WINDOW one_week AS (ORDER BY date ROWS 6 PRECEDING), four_weeks AS (ORDER BY date ROWS 27 PRECEDING)
