SELECT row_number() OVER (ORDER BY reviews_count DESC, app_name NULLS LAST, app_id NULLS LAST) AS rank,
       app_id, app_name, reviews_count, avg_rating
FROM {{app_kpis}}
QUALIFY rank <= 10
