SELECT cst_marital_status, cst_gender, count(*) AS row_count FROM {{silver_customers}} GROUP BY ALL
