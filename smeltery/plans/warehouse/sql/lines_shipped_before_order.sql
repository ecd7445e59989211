SELECT * EXCLUDE (dwh_create_time) FROM {{silver_sales}} WHERE sls_ship_dt < sls_order_dt
