SELECT page_id, pos, nullif(appId, '') AS app_id, nullif(title, '') AS app_name, nullif(reviewId, '') AS reviewId,
       nullif(userName, '') AS userName, r.score, nullif(content, '') AS content, thumbsUpCount, "at"
FROM {{incremental_review_landing}} AS r LEFT JOIN {{shared/last_listings}} AS l ON l.app_id = nullif(appId, '')
