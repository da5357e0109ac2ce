-- Both raw tables' lines, stripped and classified.
SELECT *, CASE WHEN line = '' THEN 'blank' WHEN NOT json_valid(line) THEN 'malformed'
               WHEN line LIKE '{%' THEN 'record' ELSE 'not_object' END AS status
FROM (SELECT source, seq, regexp_replace(line_text, {{shared/outer_white_space}}, '', 'g') AS line
      FROM (SELECT 'raw_apps' AS source, * FROM raw_apps UNION ALL SELECT 'raw_reviews', * FROM raw_reviews))
