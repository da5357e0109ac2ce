WITH rated AS (SELECT * FROM app_reviews WHERE app_id IS NOT NULL AND score BETWEEN 1 AND 5),
     apps AS (SELECT app_id, count(*) FILTER (score <= 2) AS l, count(*) FILTER (score > 2) AS h
              FROM rated GROUP BY app_id),
     terms AS (
         SELECT app_id, term, count(*) FILTER (score <= 2) AS low_reviews, count(*) FILTER (score > 2) AS other_reviews
         FROM (SELECT app_id, score, unnest(list_distinct(regexp_extract_all(lower(content_text), '\p{L}+'))) AS term
               FROM rated)
         GROUP BY app_id, term
     )
SELECT app_id,
       row_number() OVER (PARTITION BY app_id
                          ORDER BY (low_reviews + 1) / (other_reviews + 1) DESC, low_reviews DESC, term) AS rank,
       term, low_reviews, other_reviews, ((low_reviews + 1) / (l + 2)) / ((other_reviews + 1) / (h + 2)) AS lift
FROM terms JOIN apps USING (app_id)
WHERE low_reviews >= 5 AND (low_reviews + 1) * (h + 2) > (other_reviews + 1) * (l + 2)
QUALIFY rank <= 10
