WITH apps AS (
    SELECT app_id, date_trunc('month', date)::DATE AS m, avg(coalesce(score, 0)::DOUBLE) AS rating,
           count(*) / sum(count(*)) OVER (PARTITION BY m) AS share
    FROM {{shared/dated_reviews}} GROUP BY app_id, m
), months AS (
    SELECT m, sum(rating * share) AS overall FROM apps GROUP BY m
), compared AS (
    SELECT l.m, app_id, e.overall AS overall_0, l.overall AS overall_1,
           arg_min(rating, a.m) AS rating_0, arg_max(rating, a.m) AS rating_1,
           coalesce(sum(share) FILTER (a.m = e.m), 0) AS share_0, coalesce(sum(share) FILTER (a.m = l.m), 0) AS share_1
    FROM months AS e JOIN months AS l ON l.m = e.m + INTERVAL 1 MONTH JOIN apps AS a ON a.m IN (e.m, l.m)
    GROUP BY ALL
)
SELECT strftime(m, '%Y-%m') AS month, app_id, (share_0 + share_1) / 2 * (rating_1 - rating_0) AS rating_effect,
       (share_1 - share_0) * ((rating_0 + rating_1) / 2 - (overall_0 + overall_1) / 2) AS mix_effect,
       overall_1 - overall_0 AS overall_change
FROM compared
