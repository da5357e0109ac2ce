WITH candidates AS {{shared/candidates}}, written AS {{ingest_raw_reviews}}
SELECT (SELECT count(*) FROM candidates) AS candidates,
       (SELECT count(*) FROM candidates WHERE is_listed) AS apps_written,
       (SELECT count(*) FROM written) AS reviews_written,
       (SELECT count(*)
        FROM written WHERE appId NOT IN (SELECT appId FROM {{ingest_failures}})) AS reviews_without_error
