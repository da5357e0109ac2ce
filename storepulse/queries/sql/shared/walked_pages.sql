-- The attempt that counts for each page, with its status and the reviews accepted up to it.
WITH attempts AS (
    SELECT *, coalesce(len(reviews), 0)::INT AS page_size,
           CASE WHEN error_text IS NOT NULL THEN 'failed' WHEN coalesce(len(reviews), 0) = 0 THEN 'empty'
                WHEN coalesce(next_token, '') = '' THEN 'last' ELSE 'more' END AS own_status
    FROM review_pages
    QUALIFY row_number() OVER (PARTITION BY app_id, page_no ORDER BY page_id DESC) = 1
), judged AS (
    SELECT *, CASE WHEN page_no > min(page_no) FILTER (own_status <> 'more') OVER (PARTITION BY app_id)
                   THEN 'skipped' ELSE own_status END AS status
    FROM attempts
)
SELECT *, sum(CASE WHEN status IN ('more', 'last') THEN page_size ELSE 0 END)
              OVER (PARTITION BY app_id ORDER BY page_no)::BIGINT AS running_total
FROM judged
