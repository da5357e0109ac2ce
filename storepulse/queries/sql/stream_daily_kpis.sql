SELECT * FROM {{daily_kpis}}
