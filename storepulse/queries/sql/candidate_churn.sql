WITH searches AS (
    SELECT search_id, lower(trim(arg_min(phrase, hit_rank), ' ')) AS phrase, arg_min(searched_at, hit_rank) AS ts
    FROM search_hits GROUP BY search_id
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY ts DESC, search_id DESC) AS age
    FROM searches QUALIFY count(*) OVER (PARTITION BY phrase) > 1
)
SELECT aged.phrase, app_id, min(hit_rank) FILTER (age = 2) AS old_rank, min(hit_rank) FILTER (age = 1) AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END AS change
FROM aged JOIN search_hits USING (search_id)
WHERE age <= 2 AND hit_rank <= 40 AND app_id IS NOT NULL
GROUP BY aged.phrase, app_id
