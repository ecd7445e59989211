WITH pairs AS (SELECT bdate, NULL::DATE FROM erp_cust_az12 WHERE bdate > DATE '2025-01-01')
FROM {{changed_pairs}}
