WITH records AS {{shared/raw_records}},
     fields AS (SELECT DISTINCT source, unnest(json_keys(line)) AS field FROM records)
SELECT source, field,
       CASE coalesce(json_type(line, '/' || field), 'absent')
            WHEN 'absent' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY source, field) * 100 AS pct,
       min(seq) AS first_seq
FROM records JOIN fields USING (source)
GROUP BY 1, 2, 3
