-- Rows read and written by the load of each cleaned and each star table.
WITH customers AS (SELECT count(*) AS raw, count(DISTINCT cst_id) AS kept FROM crm_cust_info)
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, raw AS rows_in, kept AS rows_out FROM customers
UNION ALL SELECT 'silver', 'crm_prd_info', count(*), count(*) FROM crm_prd_info
UNION ALL SELECT 'silver', 'crm_sales_details', count(*), count(*) FROM crm_sales_details
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*), count(*) FROM erp_loc_a101
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*), count(*) FROM erp_cust_az12
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*), count(*) FROM erp_px_cat_g1v2
UNION ALL
SELECT 'gold', unnest(['dim_customers', 'dim_product', 'fact_sales']),
       unnest([(SELECT kept FROM customers), (SELECT count(*) FROM crm_prd_info),
               (SELECT count(*) FROM crm_sales_details)]),
       unnest([customer_rows, product_rows, fact_rows])
FROM {{star_summary}}
