WITH features AS (
    SELECT DISTINCT app_id, array_to_string(regexp_extract_all(lower(bullet), '\p{L}+'), ' ') AS feature
    FROM {{shared/bullets}}
), rated AS (
    SELECT app_id, score, avg(score) OVER (PARTITION BY app_id) AS app_mean,
           regexp_replace(' ' || lower(content_text) || ' ', '\P{L}+', ' ', 'g') AS wording
    FROM app_reviews WHERE score BETWEEN 1 AND 5
)
SELECT f.app_id, feature, count(score) AS mentions, avg(score) AS mean_score,
       avg((score <= 2)::INT) * 100 AS low_rating_pct,
       avg(score) - max(app_mean) AS score_gap
FROM features AS f LEFT JOIN rated AS r ON r.app_id = f.app_id AND contains(wording, ' ' || feature || ' ')
WHERE feature <> ''
GROUP BY f.app_id, feature
