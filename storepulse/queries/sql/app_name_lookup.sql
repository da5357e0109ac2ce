SELECT app_id, arg_max_null(title, seq) AS app_name, max(seq) AS last_seq, count(*) AS records
FROM (SELECT seq, json_extract_string(line, '$.appId') AS app_id, json_extract_string(line, '$.title') AS title
      FROM {{shared/raw_records}} WHERE source = 'raw_apps' AND json_type(line, '$.appId') = 'VARCHAR')
WHERE app_id <> ''
GROUP BY app_id
