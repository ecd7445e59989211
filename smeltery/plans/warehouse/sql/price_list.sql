SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_price, count(*) AS row_count
FROM {{silver_sales}} WHERE sls_prd_key IS NOT NULL AND sls_price IS NOT NULL GROUP BY ALL
