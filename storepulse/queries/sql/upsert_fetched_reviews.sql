WITH stored AS (
    SELECT review_id, struct_pack(app_id, score, content_text, thumbs_up_count, at_text) AS old_row
    FROM app_reviews WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1
), incoming AS (
    SELECT e.review_id AS review_id,
           struct_pack(app_id, score := e.score, content_text := e.content_text, thumbs_up_count := e.thumbs_up_count,
                       at_text := strftime(e.written_at, '%Y-%m-%d %H:%M:%S')) AS new_row
    FROM (SELECT app_id, page_id, unnest(reviews) AS e, generate_subscripts(reviews, 1) AS pos
          FROM review_pages WHERE error_text IS NULL)
    WHERE e.review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.review_id ORDER BY page_id DESC, pos DESC) = 1
)
SELECT review_id, unnest(coalesce(new_row, old_row)),
       CASE WHEN stored.review_id IS NULL THEN 'inserted' WHEN incoming.review_id IS NULL THEN 'kept'
            WHEN old_row IS NOT DISTINCT FROM new_row THEN 'unchanged' ELSE 'updated' END AS action
FROM stored FULL JOIN incoming USING (review_id)
