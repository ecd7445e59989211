SELECT sls_order_num, sls_prd_key, sls_cust_id,
       days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
       new_sales AS sls_sales, sls_quantity, new_price AS sls_price,
       TIMESTAMP '2025-01-01' AS dwh_create_time
FROM {{repaired_sales}}
