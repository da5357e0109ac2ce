SELECT source, seq, status, len(list_distinct(json_keys(record)))::INT AS key_count,
       CASE WHEN json_type(record, '$.appId') = 'VARCHAR' THEN json_extract_string(record, '$.appId') END AS appId
FROM (SELECT *, CASE WHEN status = 'record' THEN line END AS record FROM {{shared/raw_lines}})
