WITH current_rows AS (
    SELECT app_id, review_id, seq, score, content_text, coalesce(thumbs_up_count, 0) AS thumbs_up_count,
           CASE WHEN score IN (1, 2) THEN 'critical' WHEN score IN (4, 5) THEN 'positive' END AS side
    FROM app_reviews WHERE app_id IS NOT NULL AND review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY collected_at DESC, seq DESC) = 1
)
SELECT app_id, side, row_number() OVER (PARTITION BY app_id, side ORDER BY thumbs_up_count DESC, seq) AS rank,
       review_id, score, thumbs_up_count, content_text
FROM current_rows
WHERE side IS NOT NULL AND regexp_replace(content_text, {{shared/outer_white_space}}, '', 'g') <> ''
QUALIFY rank <= 3
