SELECT coalesce(d.country, 'n/a') AS country, count(*) AS row_count
FROM {{gold_dim_customers}} d GROUP BY 1
