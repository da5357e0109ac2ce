WITH tags AS (
    SELECT DISTINCT app_id, tag.category_name AS category_name
    FROM (SELECT app_id, unnest(categories) AS tag FROM {{shared/last_listings}})
)
SELECT category_name, count(DISTINCT tags.app_id) AS apps, count(DISTINCT r.app_id) AS reviewed_apps,
       count(seq) AS reviews_count, avg(coalesce(score, 0)) FILTER (seq IS NOT NULL) AS avg_rating
FROM tags LEFT JOIN app_reviews AS r ON r.app_id = tags.app_id
WHERE category_name IS NOT NULL
GROUP BY category_name
