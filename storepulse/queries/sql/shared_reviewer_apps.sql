WITH verdicts AS (
    SELECT user_name, app_id, arg_max(score, seq) AS score
    FROM app_reviews WHERE app_id IS NOT NULL AND score BETWEEN 1 AND 5 AND user_name NOT IN ('', 'A store user')
    GROUP BY user_name, app_id
    QUALIFY count(*) OVER (PARTITION BY user_name) <= 50
)
SELECT a.app_id AS app_a, b.app_id AS app_b, count(*) AS shared_reviewers,
       count(*) FILTER (a.score > b.score) AS prefer_a, count(*) FILTER (a.score < b.score) AS prefer_b
FROM verdicts AS a JOIN verdicts AS b ON a.user_name = b.user_name AND a.app_id < b.app_id
GROUP BY ALL
HAVING count(*) >= 2
