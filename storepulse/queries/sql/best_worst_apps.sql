WITH apps AS (
    SELECT app_id, app_name, reviews_count, avg_rating
    FROM {{app_kpis}} WHERE app_id IS NOT NULL AND reviews_count >= 20
)
SELECT 'best' AS side, row_number() OVER (ORDER BY avg_rating DESC, reviews_count DESC, app_id) AS rank, *
FROM apps QUALIFY rank <= 10
UNION ALL
SELECT 'worst', row_number() OVER (ORDER BY avg_rating, reviews_count DESC, app_id) AS rank, *
FROM apps QUALIFY rank <= 10
