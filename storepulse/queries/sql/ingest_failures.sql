WITH candidates AS {{shared/candidates}}
SELECT app_id AS appId, 'metadata' AS stage, NULL::INT AS page_no, NULL AS error_text, 0::BIGINT AS reviews_kept
FROM candidates WHERE NOT is_listed
UNION ALL
SELECT app_id, 'reviews', page_no, error_text, running_total
FROM candidates JOIN {{shared/walked_pages}} USING (app_id)
WHERE is_listed AND status = 'failed' AND running_total < 1000
