SELECT table_name, column_name, raw_value, raw_value LIKE ' %' AS leading_space,
       raw_value LIKE '% ' AS trailing_space, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, column_name, raw_value
    FROM crm_cust_info UNPIVOT (raw_value FOR column_name IN (cst_firstname, cst_lastname))
    UNION ALL
    SELECT 'erp_px_cat_g1v2', column_name, raw_value
    FROM erp_px_cat_g1v2 UNPIVOT (raw_value FOR column_name IN (cat, subcat, maintenance))
)
WHERE leading_space OR trailing_space
GROUP BY ALL
