WITH unmarked AS (
    SELECT seq, score, thumbs_up_count,
           CASE WHEN NOT list_contains(markers, app_id) THEN app_id END AS app_id,
           CASE WHEN NOT list_contains(markers, app_name) THEN app_name END AS app_name,
           CASE WHEN NOT list_contains(markers, review_id) THEN review_id END AS reviewId,
           CASE WHEN NOT list_contains(markers, user_name) THEN user_name END AS userName,
           CASE WHEN NOT list_contains(markers, content_text) THEN content_text ELSE '' END AS content,
           CASE WHEN NOT list_contains(markers, at_text) THEN at_text END AS at_text
    FROM (SELECT *, {{shared/markers}} AS markers FROM app_reviews)
)
SELECT seq, app_id, app_name, reviewId, userName, score::DOUBLE AS score, content,
       coalesce(thumbs_up_count, 0) AS thumbsUpCount, at_text AS "at",
       length(regexp_replace(content, {{shared/outer_white_space}}, '', 'g'))::INT AS content_length,
       {{shared/time_of_at_text}} AS at_dt
FROM unmarked
