WITH RECURSIVE named AS (SELECT app_id, review_id FROM app_reviews WHERE trim(app_id, ' ') <> ''),
ids AS (SELECT app_id, count(*) AS reviews_count FROM named GROUP BY app_id),
reviewed AS (SELECT DISTINCT * FROM named WHERE review_id <> ''),
links AS (
    SELECT a.app_id AS near, b.app_id AS far FROM reviewed AS a JOIN reviewed AS b USING (review_id)
    UNION
    SELECT a.app_id, b.app_id FROM ids AS a JOIN ids AS b ON lower(trim(a.app_id, ' ')) = lower(trim(b.app_id, ' '))
), reach AS (
    SELECT app_id, reviews_count, app_id AS other FROM ids
    UNION
    SELECT app_id, reviews_count, far FROM reach JOIN links ON near = other
)
SELECT reach.app_id, reach.reviews_count, first(other ORDER BY ids.reviews_count DESC, other) AS canonical_app_id,
       count(*) AS group_ids, sum(ids.reviews_count)::BIGINT AS group_reviews
FROM reach JOIN ids ON ids.app_id = other
GROUP BY 1, 2
