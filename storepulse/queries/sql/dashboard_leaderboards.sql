WITH kpis AS {{app_kpis}}
SELECT * FROM {{shared/ranked_apps}}
