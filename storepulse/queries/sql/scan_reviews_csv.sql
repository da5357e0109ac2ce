WITH cells AS (
    SELECT seq, unnest(string_split(header_line, ',')) AS name,
           unnest(regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS written
    FROM review_csv_records
), unquoted AS (
    SELECT seq, name, CASE WHEN written LIKE '"%' THEN replace(written[2:-2], '""', '"') ELSE written END AS plain,
           CASE WHEN NOT list_contains({{shared/markers}}, plain) THEN plain END AS cell,
           CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM cells
), records AS (
    SELECT seq, max(cell) FILTER (name = 'app_id') AS app_id, max(cell) FILTER (name = 'app_name') AS app_name,
           max(cell) FILTER (name = 'reviewId') AS reviewId, max(cell) FILTER (name = 'userName') AS userName,
           max(number) FILTER (name = 'score') AS score, coalesce(max(cell) FILTER (name = 'content'), '') AS content,
           coalesce(try_cast(trunc(max(number) FILTER (name = 'thumbsUpCount')) AS BIGINT), 0) AS thumbsUpCount,
           max(cell) FILTER (name = 'at') AS at_text, max(cell) FILTER (name = 'appVersion') AS appVersion
    FROM unquoted GROUP BY seq
)
SELECT * EXCLUDE (at_text, appVersion), at_text AS "at", {{shared/time_of_at_text}} AS at_dt, appVersion FROM records
