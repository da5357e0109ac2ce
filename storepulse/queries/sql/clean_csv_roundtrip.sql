SELECT app_id, app_name, reviewId, userName, score::VARCHAR AS score, content, thumbsUpCount::VARCHAR AS thumbsUpCount,
       "at", count(*) AS table_copies, count(*) AS csv_copies, false AS differs
FROM {{clean_reviews}}
GROUP BY ALL
