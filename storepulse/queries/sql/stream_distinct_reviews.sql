SELECT DISTINCT review_id, app_id, at_text, score, content_text FROM app_reviews WHERE review_id IS NOT NULL
