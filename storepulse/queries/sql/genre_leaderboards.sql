WITH apps AS (
    SELECT genre, app_id, title, count(*) AS rated_reviews, sum(r.score) AS stars,
           sum(count(*)) OVER (PARTITION BY genre) AS genre_reviews,
           sum(sum(r.score)) OVER (PARTITION BY genre) AS genre_stars
    FROM app_reviews AS r JOIN {{shared/last_listings}} USING (app_id)
    WHERE r.score BETWEEN 1 AND 5 AND genre IS NOT NULL
    GROUP BY genre, app_id, title
), weighted AS (
    SELECT *, (stars * genre_reviews + 20 * genre_stars) / ((rated_reviews + 20) * genre_reviews) AS weighted_rating
    FROM apps
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY weighted_rating DESC, rated_reviews DESC, app_id) AS rank,
       app_id, title, rated_reviews, stars / rated_reviews AS mean_score, weighted_rating
FROM weighted
QUALIFY rank <= 10
