WITH neighbours AS (
    SELECT review_id, score AS to_score, content_text, lag(score) OVER versions AS from_score,
           lag(content_text) OVER versions AS earlier_text, lag(replied_at) OVER versions AS earlier_reply
    FROM app_reviews WHERE review_id IS NOT NULL AND score BETWEEN 1 AND 5
    WINDOW versions AS (PARTITION BY review_id ORDER BY collected_at, seq)
)
SELECT from_score, to_score, count(*) AS edits, count(DISTINCT review_id) AS reviews,
       count(earlier_reply) AS after_reply
FROM neighbours
WHERE from_score IS NOT NULL AND (from_score <> to_score OR earlier_text IS DISTINCT FROM content_text)
GROUP BY from_score, to_score
