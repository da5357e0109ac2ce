-- Every entry of the accepted pages of listed apps, numbered per app.
SELECT app_id AS appId, row_number() OVER (PARTITION BY app_id ORDER BY page_no, pos) AS arrival_no,
       e.review_id AS reviewId, e.user_name AS userName, e.score AS score, e.content_text AS content,
       e.thumbs_up_count AS thumbsUpCount, strftime(e.written_at, '%Y-%m-%d %H:%M:%S') AS "at"
FROM (SELECT app_id, page_no, unnest(reviews) AS e, generate_subscripts(reviews, 1) AS pos
      FROM {{shared/walked_pages}}
      WHERE status IN ('more', 'last') AND app_id IN (SELECT app_id FROM app_listings))
