SELECT sls_order_dt, count(*) AS row_count FROM {{silver_sales}} GROUP BY ALL
