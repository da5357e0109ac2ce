-- Each cleaned field of each record, read in every way: as text, integer, double and time.
WITH fields AS (
    SELECT source, seq, line,
           unnest(['appId', 'title', 'developer', 'score', 'ratings', 'installs', 'genre', 'price', 'reviewId',
                   'userName', 'content', 'thumbsUpCount', 'at']) AS field
    FROM {{shared/raw_records}}
), typed AS (
    SELECT source, seq, field, json_type(line, '$.' || field) AS kind, json_extract_string(line, '$.' || field) AS txt,
           regexp_replace(translate(txt, ',+', ''), {{shared/outer_white_space}}, '', 'g') AS bare,
           kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           regexp_extract(
               txt,
               '\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(?:[.,]\d+)?)?)?'
                   || '(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?\z',
               ['d', 'h', 'm', 's']) AS iso,
           iso['d'] || ' ' || lpad(iso['h'], 2, '0') || ':' || lpad(iso['m'], 2, '0') || ':' || lpad(iso['s'], 2, '0')
               AS at_text
    FROM fields
)
SELECT source, seq, field, kind, txt,
       CASE WHEN kind = 'BOOLEAN' THEN (txt = 'true')::BIGINT
            WHEN (is_number OR kind = 'VARCHAR') AND regexp_full_match(bare, '-?[0-9]+') THEN try_cast(bare AS BIGINT)
            WHEN is_number THEN try_cast(trunc(try_cast(txt AS DOUBLE)) AS BIGINT) END AS as_integer,
       CASE WHEN kind = 'BOOLEAN' THEN (txt = 'true')::DOUBLE
            WHEN (is_number OR kind = 'VARCHAR') AND isfinite(try_cast(bare AS DOUBLE))
                 AND regexp_full_match(bare, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]-?[0-9]+)?')
            THEN try_cast(bare AS DOUBLE) END AS as_double,
       {{shared/time_of_at_text}} IS NOT NULL AS is_time,
       CASE WHEN is_time THEN at_text
            WHEN kind = 'VARCHAR' THEN nullif(txt, '')
            WHEN txt NOT IN ('false', '[]', '{}') AND try_cast(txt AS DOUBLE) IS DISTINCT FROM 0 THEN txt END AS as_time
FROM typed
