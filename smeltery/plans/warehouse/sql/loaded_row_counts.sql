WITH crm_cust_info AS {{delivered_customers}}, crm_prd_info AS {{delivered_products}},
     crm_sales_details AS {{delivered_sales}}, erp_loc_a101 AS {{delivered_locations}},
     erp_cust_az12 AS {{delivered_demographics}}, erp_px_cat_g1v2 AS {{delivered_categories}}
SELECT 'bronze' AS layer, table_name, 'loaded' AS status,
       count(line_no) AS rows_in, count(line_no) - count(reason) AS rows_out
FROM (SELECT DISTINCT table_name FROM {{raw_columns}})
LEFT JOIN {{judged_lines}} ON target_table = table_name
GROUP BY table_name
UNION ALL
SELECT layer, table_name, 'loaded', rows_in, rows_out FROM {{table_row_counts}}
