SELECT app_id, count(*) AS reviews_count, count(*) FILTER (is_current) AS current_reviews,
       (reviews_count - current_reviews) / reviews_count * 100 AS duplicate_pct,
       avg(coalesce(score, 0)) AS avg_rating, avg(coalesce(score, 0)) FILTER (is_current) AS current_avg_rating
FROM (SELECT *, review_id IS NULL
                OR row_number() OVER (PARTITION BY app_id, review_id
                                      ORDER BY collected_at DESC, seq DESC) = 1 AS is_current
      FROM app_reviews)
GROUP BY app_id
