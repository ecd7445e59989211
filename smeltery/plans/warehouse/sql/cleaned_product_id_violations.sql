SELECT prd_id, count(*) AS row_count FROM {{silver_products}} GROUP BY ALL HAVING count(prd_id) <> 1
