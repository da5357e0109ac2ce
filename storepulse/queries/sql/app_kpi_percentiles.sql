SELECT *, cume_dist() OVER (ORDER BY reviews_count) * 100 AS volume_pctl,
       cume_dist() OVER (ORDER BY avg_rating) * 100 AS rating_pctl,
       cume_dist() OVER (ORDER BY avg_thumbs_up) * 100 AS engagement_pctl
FROM (SELECT app_id, count(*) AS reviews_count, sum(coalesce(score, 0)) / count(*) AS avg_rating,
             sum(coalesce(thumbs_up_count, 0)) / count(*) AS avg_thumbs_up
      FROM app_reviews WHERE app_id IS NOT NULL GROUP BY app_id)
