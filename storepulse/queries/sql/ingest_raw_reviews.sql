SELECT * FROM {{shared/accepted_entries}}
WHERE arrival_no <= 1000 AND appId IN (SELECT app_id FROM {{shared/candidates}})
