WITH app_reviews AS (
    SELECT seq, app_id, app_name, reviewId AS review_id, userName AS user_name, score, content AS content_text,
           thumbsUpCount AS thumbs_up_count, "at" AS at_text
    FROM {{clean_reviews}}
)
SELECT * FROM {{app_kpis}}
