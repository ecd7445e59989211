-- How often each value, as text, occurs in each column of the six raw tables. Empty text counts as null.
SELECT table_name, column_name, nullif(value, '') AS value, count(*) AS uses
FROM (
    SELECT 'crm_cust_info' AS table_name, COLUMNS(*)::TEXT FROM crm_cust_info
    UNION ALL BY NAME
    SELECT 'crm_prd_info' AS table_name, COLUMNS(*)::TEXT FROM crm_prd_info
    UNION ALL BY NAME
    SELECT 'crm_sales_details' AS table_name, COLUMNS(*)::TEXT FROM crm_sales_details
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, COLUMNS(*)::TEXT FROM erp_loc_a101
    UNION ALL BY NAME
    SELECT 'erp_cust_az12' AS table_name, COLUMNS(*)::TEXT FROM erp_cust_az12
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS table_name, COLUMNS(*)::TEXT FROM erp_px_cat_g1v2
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
GROUP BY ALL
