WITH priced AS (
    SELECT r.app_id, l.price, stars, date
    FROM {{shared/dated_reviews}} AS r LEFT JOIN app_listings AS l ON l.app_id = r.app_id AND l.fetched_at <= r.ts
    WHERE r.app_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY fetched_at DESC, listing_id DESC) = 1
)
SELECT app_id, price, count(*) AS reviews_count, avg(stars) AS avg_rating, min(date) AS first_date,
       max(date) AS last_date
FROM priced
GROUP BY app_id, price
