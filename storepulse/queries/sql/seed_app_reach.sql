WITH RECURSIVE members AS (
    SELECT DISTINCT search_id, app_id FROM search_hits WHERE hit_rank <= 40 AND app_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.app_id AS near, b.app_id AS far FROM members AS a JOIN members AS b USING (search_id)
), circles (hops, apps, size_before) AS (
    -- The apps within each number of hops, until the circle stops growing.
    SELECT 0, ['com.example.quillmoth'], 0::BIGINT
    UNION ALL
    SELECT hops + 1, list(DISTINCT far), size
    FROM (SELECT hops, len(apps) AS size, unnest(apps) AS near FROM circles WHERE len(apps) > size_before)
    JOIN links USING (near)
    GROUP BY hops, size
), distances AS (
    SELECT app_id, min(hops)::INT AS hops FROM (SELECT unnest(apps) AS app_id, hops FROM circles) GROUP BY app_id
)
SELECT apps.app_id, d.hops,
       (SELECT min(near) FROM links JOIN distances AS n ON n.app_id = near
        WHERE far = apps.app_id AND n.hops = d.hops - 1) AS via_app_id
FROM (SELECT app_id FROM members UNION SELECT 'com.example.quillmoth') AS apps
LEFT JOIN distances AS d ON d.app_id = apps.app_id
