SELECT prd_line, count(*) AS row_count FROM {{silver_products}} GROUP BY ALL
