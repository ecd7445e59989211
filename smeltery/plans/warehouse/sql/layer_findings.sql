-- The findings of the seven standard checks on the tables of one layer.
SELECT 'customer_id' AS check_name, count(*) AS findings
FROM (SELECT cst_id FROM customers GROUP BY ALL HAVING count(cst_id) <> 1)
UNION ALL SELECT 'product_id', count(*)
FROM (SELECT prd_id FROM products GROUP BY ALL HAVING count(prd_id) <> 1)
UNION ALL SELECT 'name_spaces', count(*) FROM customers
WHERE regexp_matches(cst_firstname, '^ | $') OR regexp_matches(cst_lastname, '^ | $')
UNION ALL SELECT 'category_spaces', count(*) FROM erp_px_cat_g1v2
WHERE list_bool_or([regexp_matches(label, '^ | $') FOR label IN [cat, subcat, maintenance]])
UNION ALL SELECT 'product_dates', count(*) FROM products WHERE prd_end_dt < prd_start_dt
UNION ALL SELECT 'measures', count(*) FROM sales
WHERE (least(sls_sales, sls_quantity, sls_price) > 0
       AND sls_sales = sls_quantity::BIGINT * sls_price) IS NOT TRUE
UNION ALL SELECT 'birthdate', count(*) FROM demographics
WHERE bdate NOT BETWEEN DATE '1925-01-01' AND DATE '2025-01-01'
