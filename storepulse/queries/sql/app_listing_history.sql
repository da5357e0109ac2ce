WITH flagged AS (
    SELECT *, lag((title, developer, genre, price)) OVER (PARTITION BY app_id ORDER BY fetched_at, listing_id)
              IS DISTINCT FROM (title, developer, genre, price) AS starts_version
    FROM app_listings WHERE app_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (starts_version) OVER (PARTITION BY app_id ORDER BY fetched_at, listing_id) AS version_no
    FROM flagged
)
SELECT app_id, version_no, title, developer, genre, price, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY app_id ORDER BY version_no) AS valid_to, count(*) AS fetches
FROM numbered
GROUP BY app_id, version_no, title, developer, genre, price
