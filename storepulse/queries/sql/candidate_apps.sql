WITH found AS (
    SELECT search_id, app_id, min(hit_rank) AS first_rank
    FROM search_hits WHERE hit_rank <= 40 AND app_id IS NOT NULL GROUP BY ALL
), seeded AS (
    SELECT * FROM found
    UNION
    SELECT search_id, 'com.example.quillmoth', NULL FROM search_hits
    WHERE search_id NOT IN (SELECT search_id FROM found WHERE app_id = 'com.example.quillmoth')
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY first_rank NULLS FIRST) AS position,
       app_id AS appId, first_rank
FROM seeded
