SELECT seq, app_id, row_number() OVER (PARTITION BY app_id ORDER BY seq) AS arrival_no, review_id, score
FROM app_reviews
QUALIFY arrival_no <= 1000
