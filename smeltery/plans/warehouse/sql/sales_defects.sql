SELECT CASE WHEN NOT was_invalid THEN 'none'
            WHEN list_count([sls_sales, sls_quantity, sls_price]) < 3 THEN 'missing'
            WHEN least(sls_sales, sls_quantity, sls_price) < 1 THEN 'not_positive'
            ELSE 'inconsistent' END AS defect,
       count(*) AS row_count
FROM {{repaired_sales}} GROUP BY ALL
