SELECT dwh_create_time, count(*) AS row_count FROM {{silver_sales_append}} GROUP BY ALL
