WITH fetches AS (
    SELECT app_id, fetched_at, ratings,
           CASE WHEN isfinite(score) AND score BETWEEN 1 AND 5 THEN score * ratings END AS stars
    FROM app_listings WHERE app_id <> '' AND ratings >= 0
    QUALIFY row_number() OVER (PARTITION BY app_id, fetched_at ORDER BY listing_id DESC) = 1
)
SELECT l.app_id, e.fetched_at AS from_time, l.fetched_at AS to_time, l.ratings - e.ratings AS new_ratings,
       new_ratings / ((epoch_us(to_time) - epoch_us(from_time)) / 86400e6) AS ratings_per_day,
       CASE WHEN new_ratings > 0 THEN (l.stars - e.stars) / new_ratings END AS implied_mean
FROM fetches AS l ASOF JOIN fetches AS e ON l.app_id = e.app_id AND l.fetched_at > e.fetched_at
