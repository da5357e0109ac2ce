WITH cleaned AS (
    SELECT seq,
           nullif(max(txt) FILTER (field = 'appId'), '') AS app_id,
           nullif(max(txt) FILTER (field = 'reviewId'), '') AS reviewId,
           nullif(max(txt) FILTER (field = 'userName'), '') AS userName,
           max(as_integer) FILTER (field = 'score') AS score,
           nullif(max(txt) FILTER (field = 'content'), '') AS content,
           max(as_integer) FILTER (field = 'thumbsUpCount') AS thumbsUpCount,
           max(as_time) FILTER (field = 'at') AS "at"
    FROM {{shared/raw_values}} WHERE source = 'raw_reviews' GROUP BY seq
)
SELECT seq, app_id, nullif(app_name, '') AS app_name, reviewId, userName, score, content, thumbsUpCount, "at"
FROM cleaned LEFT JOIN {{app_name_lookup}} USING (app_id)
