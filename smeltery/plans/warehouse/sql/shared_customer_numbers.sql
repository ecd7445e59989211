SELECT upper(rtrim(cst_key, ' ')) AS customer_number, count(*) AS row_count
FROM {{silver_customers}} WHERE cst_key IS NOT NULL GROUP BY ALL HAVING row_count > 1
