WITH pairs AS (SELECT sls_price, new_price FROM {{repaired_sales}})
FROM {{changed_pairs}}
