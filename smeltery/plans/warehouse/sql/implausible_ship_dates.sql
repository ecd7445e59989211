SELECT sls_ship_dt, if(year(sls_ship_dt) < 2000, 'too_old', 'future') AS reason, count(*) AS row_count
FROM {{silver_sales}}
WHERE sls_ship_dt NOT BETWEEN DATE '2000-01-01' AND DATE '2025-01-01'
GROUP BY ALL
