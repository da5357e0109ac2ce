WITH counts AS (
    SELECT date_trunc('month', date) AS first_day, app_id, count(*) AS reviews_count
    FROM {{shared/dated_reviews}} WHERE app_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY reviews_count DESC, app_id) AS rank,
           reviews_count / sum(reviews_count) OVER (PARTITION BY first_day) * 100 AS share_pct
    FROM counts
)
SELECT strftime(m.first_day, '%Y-%m') AS month, m.rank, m.app_id, m.reviews_count, m.share_pct, p.rank AS prev_rank
FROM ranked AS m LEFT JOIN ranked AS p ON p.app_id = m.app_id AND p.first_day + INTERVAL 1 MONTH = m.first_day
WHERE m.rank <= 10
