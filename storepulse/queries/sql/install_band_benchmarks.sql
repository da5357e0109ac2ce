WITH reviewed AS (SELECT app_id, count(*) AS n, sum(coalesce(score, 0)) AS stars FROM app_reviews GROUP BY app_id),
     apps AS (SELECT *, regexp_replace(translate(installs, ',+', ''), {{shared/outer_white_space}}, '', 'g') AS bare
              FROM {{shared/last_listings}})
SELECT CASE WHEN regexp_full_match(bare, '-?[0-9]+') THEN try_cast(bare AS BIGINT) END AS min_installs,
       CASE WHEN price = 0 THEN 'free' WHEN price > 0 AND isfinite(price) THEN 'paid' ELSE 'unknown' END AS pricing,
       count(*) AS apps, avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_store_score,
       coalesce(sum(n), 0)::BIGINT AS reviews_count, sum(stars) / sum(n) AS avg_rating
FROM apps LEFT JOIN reviewed USING (app_id)
GROUP BY 1, 2
