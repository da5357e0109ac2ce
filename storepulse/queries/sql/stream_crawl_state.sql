WITH reached AS (
    SELECT *, status IN ('more', 'last') AS is_accepted FROM {{shared/walked_pages}}
    WHERE status <> 'skipped' AND running_total - CASE WHEN is_accepted THEN page_size ELSE 0 END < 1000
)
SELECT app_id,
       CASE WHEN max(running_total) >= 1000 THEN 'capped' WHEN bool_or(status = 'failed') THEN 'failed'
            WHEN bool_and(status = 'more') THEN 'open' ELSE 'done' END AS state,
       count(*) FILTER (is_accepted) AS pages_accepted, least(max(running_total), 1000) AS reviews_accepted,
       CASE WHEN state IN ('failed', 'open') THEN arg_max(next_token, page_no) FILTER (is_accepted) END AS resume_token
FROM reached
GROUP BY app_id
