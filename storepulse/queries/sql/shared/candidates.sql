SELECT app_id, EXISTS (SELECT 1 FROM app_listings AS l WHERE l.app_id = c.app_id) AS is_listed
FROM (SELECT app_id FROM search_hits WHERE hit_rank <= 40 AND app_id IS NOT NULL
      UNION SELECT 'com.example.quillmoth') AS c
