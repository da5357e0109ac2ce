SELECT app_id, cap, count(*) AS reviews_count, avg(stars) AS avg_rating,
       avg(stars) FILTER (arrival_no <= cap) AS capped_avg_rating, capped_avg_rating - avg_rating AS bias
FROM (SELECT app_id, coalesce(score, 0) AS stars, row_number() OVER (PARTITION BY app_id ORDER BY seq) AS arrival_no,
             unnest([50, 200, 1000]) AS cap
      FROM app_reviews WHERE app_id IS NOT NULL)
GROUP BY app_id, cap
HAVING count(*) > cap
