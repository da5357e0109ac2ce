SELECT date::DATE AS date, row_number() OVER (ORDER BY date) AS point_no, daily_avg_rating AS rating FROM {{daily_kpis}}
