SELECT 'before' AS stage, * FROM {{star_summary}}
UNION ALL (
    WITH crm_cust_info AS {{delivered_customers}}, crm_prd_info AS {{delivered_products}},
         crm_sales_details AS {{delivered_sales}}, erp_loc_a101 AS {{delivered_locations}},
         erp_cust_az12 AS {{delivered_demographics}},
         erp_px_cat_g1v2 AS {{delivered_categories}}
    SELECT 'after', * FROM {{star_summary}}
)
