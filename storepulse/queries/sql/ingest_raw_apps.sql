SELECT app_id AS appId, title, developer, score, ratings, installs, genre, price, description_html AS descriptionHTML,
       len(histogram)::INT AS histogram_size, len(categories)::INT AS category_count,
       len(screenshots)::INT AS screenshot_count
FROM {{shared/last_listings}}
WHERE app_id IN (SELECT app_id FROM {{shared/candidates}})
