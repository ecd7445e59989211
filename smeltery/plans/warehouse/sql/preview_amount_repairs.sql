WITH pairs AS (SELECT sls_sales, new_sales FROM {{repaired_sales}})
FROM {{changed_pairs}}
