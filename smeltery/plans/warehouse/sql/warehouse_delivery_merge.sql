-- The star of the raw tables as they stand after the delivery. Only a delivered birth date can be January 2.
WITH all_customers AS (FROM crm_cust_info UNION ALL FROM {{delivered_customers}}),
     later_products AS {{delivered_products}},
     all_products AS (
         FROM crm_prd_info earlier ANTI JOIN later_products later
             ON upper(rtrim(later.prd_key, ' ')) IS NOT DISTINCT FROM upper(rtrim(earlier.prd_key, ' '))
             AND later.prd_start_dt IS NOT DISTINCT FROM earlier.prd_start_dt
         UNION ALL FROM later_products
     ),
     all_sales AS (
         SELECT * EXCLUDE (load_no) FROM (
             SELECT *, 1 AS load_no FROM crm_sales_details UNION ALL SELECT *, 2 FROM {{delivered_sales}}
         ) WHERE load_no = 1 OR sls_order_num IS NOT NULL
         QUALIFY load_no = max(load_no) OVER (PARTITION BY upper(rtrim(sls_order_num, ' ')))
     ),
     all_locations AS (
         SELECT * EXCLUDE (load_no) FROM (
             SELECT *, 1 AS load_no FROM erp_loc_a101 UNION ALL SELECT *, 2 FROM {{delivered_locations}}
         ) WHERE load_no = 1 OR cid IS NOT NULL
         QUALIFY load_no = max(load_no) OVER (PARTITION BY upper(rtrim(replace(cid, '-', ''), ' ')))
     ),
     all_categories AS (
         SELECT * EXCLUDE (load_no) FROM (
             SELECT *, 1 AS load_no FROM erp_px_cat_g1v2 UNION ALL SELECT *, 2 FROM {{delivered_categories}}
         ) WHERE load_no = 1 OR id IS NOT NULL
         QUALIFY load_no = max(load_no) OVER (PARTITION BY upper(rtrim(id, ' ')))
     ),
     cleaned_demographics AS (
         FROM (FROM {{silver_demographics}} UNION ALL FROM {{silver_demographics_refresh}} WHERE cid IS NOT NULL)
         QUALIFY dwh_create_time = max(dwh_create_time) OVER (PARTITION BY upper(rtrim(cid, ' ')))
     )
FROM (
    WITH crm_cust_info AS (FROM all_customers), crm_prd_info AS (FROM all_products),
         crm_sales_details AS (FROM all_sales), erp_loc_a101 AS (FROM all_locations),
         erp_px_cat_g1v2 AS (FROM all_categories)
    SELECT sls_order_num, product_key, customer_key, COLUMNS('^sls_(.*_dt|sales|quantity|price)$'),
           customer_id, country, gender, birthdate, product_number, category
    FROM {{silver_sales}}
    LEFT JOIN {{gold_dim_product}} ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
    LEFT JOIN {{customer_dimension}} ON customer_id = sls_cust_id
) AS described(order_number, product_key, customer_key, order_date, ship_date, due_date, sales, quantity, price)
