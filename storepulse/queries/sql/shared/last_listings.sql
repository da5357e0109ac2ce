SELECT * FROM app_listings
WHERE app_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY listing_id DESC) = 1
