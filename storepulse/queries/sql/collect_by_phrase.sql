WITH searches AS (
    SELECT search_id, lower(trim(arg_min(phrase, hit_rank), ' ')) AS phrase, arg_min(searched_at, hit_rank) AS ts
    FROM search_hits GROUP BY search_id
), latest AS (
    SELECT * FROM searches QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY ts DESC, search_id DESC) = 1
)
SELECT phrase, search_id, position, c.appId, l.app_id IS NOT NULL AS listed, title,
       (SELECT count(*) FROM {{shared/accepted_entries}} AS e WHERE e.appId = c.appId AND arrival_no <= 1000)
           AS reviews_written
FROM latest JOIN {{candidate_apps}} AS c USING (search_id)
LEFT JOIN {{shared/last_listings}} AS l ON l.app_id = c.appId
