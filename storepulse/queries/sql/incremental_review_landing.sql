SELECT app_id AS appId, page_id, page_no, (place - 1)::INT AS pos, e.review_id AS reviewId, e.user_name AS userName,
       e.score AS score, e.content_text AS content, e.thumbs_up_count AS thumbsUpCount,
       strftime(e.written_at, '%Y-%m-%d %H:%M:%S') AS "at"
FROM (SELECT app_id, page_id, page_no, unnest(reviews) AS e, generate_subscripts(reviews, 1) AS place FROM review_pages)
