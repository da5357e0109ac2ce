SELECT app_id, count(*) AS reviews_count, min(seq) AS first_seq,
       (SELECT l.app_id FROM app_listings AS l
        WHERE lower(trim(l.app_id, ' ')) = nullif(lower(trim(r.app_id, ' ')), '')
        GROUP BY l.app_id ORDER BY count(*) DESC, l.app_id LIMIT 1) AS suggested_app_id
FROM app_reviews AS r
WHERE NOT EXISTS (SELECT 1 FROM app_listings AS l WHERE l.app_id = r.app_id)
GROUP BY app_id
