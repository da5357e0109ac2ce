WITH places AS (
    SELECT *, strftime(searched_at, '%Y-%m') AS month, 1 / greatest(hit_rank, 1) AS worth
    FROM search_hits WHERE hit_rank <= 40 AND app_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id, app_id ORDER BY hit_rank) = 1
)
SELECT month, app_id, count(*) AS searches, count(DISTINCT lower(trim(phrase, ' '))) AS phrases,
       min(hit_rank) AS best_rank, sum(worth) / sum(sum(worth)) OVER (PARTITION BY month) * 100 AS share_of_voice_pct
FROM places
GROUP BY month, app_id
