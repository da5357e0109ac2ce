SELECT app_id, listing_id, fetched_at, title, developer, score, ratings, installs, genre, price,
       min(fetched_at) OVER (PARTITION BY app_id) AS first_fetched_at, count(*) OVER (PARTITION BY app_id) AS fetches
FROM app_listings
WHERE app_id <> ''
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, listing_id DESC) = 1
