SELECT prd_end_dt, count(*) AS row_count FROM {{silver_products}}
WHERE prd_end_dt IS NOT NULL GROUP BY ALL
