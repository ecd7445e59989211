SELECT bdate, if(year(bdate) < 1925, 'too_old', 'future') AS reason, count(*) AS row_count
FROM erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1925-01-01' AND DATE '2025-01-01'
GROUP BY bdate
