WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY app_id) AS searches
    FROM (SELECT DISTINCT search_id, app_id FROM search_hits WHERE hit_rank <= 40 AND app_id IS NOT NULL)
), pairs AS (
    SELECT a.app_id, b.app_id AS rival_id, count(*) AS shared_searches,
           count(*) / (a.searches + b.searches - count(*)) AS overlap
    FROM members AS a JOIN members AS b ON a.search_id = b.search_id AND a.app_id <> b.app_id
    GROUP BY a.app_id, b.app_id, a.searches, b.searches
)
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY overlap DESC, shared_searches DESC, rival_id) AS rank,
       rival_id, shared_searches, overlap
FROM pairs
QUALIFY rank <= 5
