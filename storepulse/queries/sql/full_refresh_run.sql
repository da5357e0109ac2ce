WITH app_reviews AS (
    SELECT row_number() OVER (ORDER BY appId, arrival_no) AS seq, appId AS app_id,
           CASE WHEN appId <> '' THEN title END AS app_name, reviewId AS review_id, userName AS user_name, r.score,
           content AS content_text, thumbsUpCount AS thumbs_up_count, "at" AS at_text
    FROM {{ingest_raw_reviews}} AS r JOIN {{shared/last_listings}} AS l ON l.app_id = r.appId
)
SELECT * FROM {{dashboard_leaderboards}}
UNION ALL
SELECT 'trend', point_no, NULL, strftime(date, '%Y-%m-%d'), rating, NULL FROM {{daily_rating_trend}}
