SELECT ['developer', 'genre', NULL, 'all'][grouping(genre, developer) + 1] AS level, genre, developer,
       count(DISTINCT app_id) AS apps, count(*) AS reviews_count, avg(coalesce(r.score, 0)) AS avg_rating,
       count(*) FILTER (r.score <= 2) / count(*) * 100 AS low_rating_pct,
       sum(coalesce(thumbs_up_count, 0))::BIGINT AS total_thumbs_up
FROM app_reviews AS r LEFT JOIN {{shared/last_listings}} USING (app_id)
GROUP BY ROLLUP (genre, developer)
HAVING count(*) > 0
