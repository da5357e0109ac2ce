WITH days AS (
    SELECT app_id, date, count(*) AS n, least(n, 3 * median(n) OVER (PARTITION BY app_id)) AS w,
           sum(score) * w / n AS stars, sum(score * score) * w / n AS squares,
           row_number() OVER (PARTITION BY app_id ORDER BY date) AS nth, count(*) OVER (PARTITION BY app_id) AS active
    FROM {{shared/dated_reviews}} WHERE score BETWEEN 1 AND 5 GROUP BY app_id, date
), thirds AS (
    SELECT app_id, s.date AS change_date, d.nth >= s.nth AS is_after,
           CASE WHEN is_after THEN ceil(3 * (d.nth - s.nth + 1) / (s.active - s.nth + 1))
                ELSE ceil(3 * d.nth / (s.nth - 1)) END AS third,
           sum(d.n) AS n, sum(d.w) AS w, sum(d.stars) AS stars, sum(d.squares) AS squares
    FROM days AS s JOIN days AS d USING (app_id)
    WHERE s.nth - 1 >= 10 AND s.active - s.nth + 1 >= 10
    GROUP BY ALL
), splits AS (
    SELECT app_id, change_date,
           (sum(n) FILTER (NOT is_after))::BIGINT AS reviews_before,
           sum(stars) FILTER (NOT is_after) / sum(w) FILTER (NOT is_after) AS mean_before,
           (sum(n) FILTER (is_after))::BIGINT AS reviews_after,
           sum(stars) FILTER (is_after) / sum(w) FILTER (is_after) AS mean_after,
           (mean_after - mean_before) / nullif(sqrt(
               greatest(sum(squares) / sum(w) - (sum(stars) / sum(w)) ** 2, 0)
               * (1 / sum(w) FILTER (NOT is_after) + 1 / sum(w) FILTER (is_after))), 0) AS z_score
    FROM thirds GROUP BY app_id, change_date
)
SELECT * FROM splits AS s
WHERE reviews_before >= 20 AND reviews_after >= 20 AND abs(z_score) >= 3.5 AND NOT EXISTS (
    SELECT * FROM thirds AS t
    WHERE t.app_id = s.app_id AND t.change_date = s.change_date
      AND ((stars / w - (mean_before + mean_after) / 2) * sign(z_score) > 0) <> is_after)
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY abs(z_score) DESC, change_date) = 1
