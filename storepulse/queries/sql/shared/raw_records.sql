SELECT source, seq, CASE WHEN status = 'record' THEN line END AS line FROM {{shared/raw_lines}} WHERE status = 'record'
