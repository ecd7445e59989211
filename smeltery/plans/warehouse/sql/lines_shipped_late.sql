SELECT * EXCLUDE (dwh_create_time) FROM {{silver_sales}}
WHERE sls_ship_dt BETWEEN sls_due_dt + 1 AND DATE '2025-01-01'
