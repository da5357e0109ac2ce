-- Stored reviews with their time and day, null where these cannot be read.
SELECT *, ts::DATE AS date, coalesce(score, 0) AS stars
FROM (SELECT *, {{shared/time_of_at_text}} AS ts FROM app_reviews)
