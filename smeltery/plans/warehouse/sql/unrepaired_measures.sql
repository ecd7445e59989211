WITH cleaned AS (
    SELECT * REPLACE (0 AS sls_order_dt, 0 AS sls_ship_dt, 0 AS sls_due_dt) FROM {{silver_sales}}
)
SELECT * FROM (WITH crm_sales_details AS (FROM cleaned) FROM {{check_sales_measures}})
