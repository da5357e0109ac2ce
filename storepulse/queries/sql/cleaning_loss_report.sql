WITH judged AS (
    SELECT source, field, seq, txt IS NULL AS is_missing,
           CASE WHEN field = 'at' THEN is_time
                WHEN source = 'raw_apps' AND field IN ('score', 'price') THEN as_double IS NOT NULL
                ELSE as_integer IS NOT NULL END AS is_parsed
    FROM {{shared/raw_values}}
)
SELECT source, field, count(seq) AS records, count(*) FILTER (is_missing) AS missing,
       count(*) FILTER (is_parsed) AS parsed, count(*) FILTER (NOT is_missing AND NOT is_parsed) AS lost,
       min(seq) FILTER (NOT is_missing AND NOT is_parsed) AS first_lost_seq
FROM (VALUES ('raw_apps', 'score'), ('raw_apps', 'ratings'), ('raw_apps', 'installs'), ('raw_apps', 'price'),
             ('raw_reviews', 'score'), ('raw_reviews', 'thumbsUpCount'), ('raw_reviews', 'at')) AS typed (source, field)
LEFT JOIN judged USING (source, field)
GROUP BY source, field
