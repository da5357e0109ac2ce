-- The five leaderboards of the rows in kpis.
WITH by_name AS (SELECT *, row_number() OVER (ORDER BY app_name NULLS LAST, app_id NULLS LAST) AS r0 FROM kpis),
     volume AS (SELECT *, row_number() OVER (ORDER BY reviews_count DESC, r0) AS r1 FROM by_name),
     engagement AS (SELECT *, row_number() OVER (ORDER BY avg_thumbs_up DESC, r1) AS r2 FROM volume),
     detail AS (SELECT *, row_number() OVER (ORDER BY avg_review_length DESC, r2) AS r3 FROM engagement),
     polarization AS (SELECT *, row_number() OVER (ORDER BY rating_std_dev DESC, r3) AS r4 FROM detail),
     velocity AS (SELECT *, row_number() OVER (ORDER BY review_velocity DESC, r4) AS r5 FROM polarization)
SELECT * FROM (
    SELECT unnest(['volume', 'engagement', 'detail', 'polarization', 'velocity']) AS chart,
           unnest([r1, r2, r3, r4, r5]) AS rank, app_id, coalesce(app_name, app_id, '') AS label,
           unnest([avg_rating, avg_thumbs_up, avg_review_length, rating_std_dev, review_velocity]) AS value,
           unnest([reviews_count || ' reviews']) AS caption
    FROM velocity)
WHERE rank <= 10
