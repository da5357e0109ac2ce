SELECT * FROM {{app_kpis}}
