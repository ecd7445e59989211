-- The columns of the six raw tables, by position.
SELECT table_name, len(spec) AS width, generate_subscripts(spec, 1) AS place,
       split_part(unnest(spec), ' ', 1) AS column_name, split_part(unnest(spec), ' ', 2) AS kind
FROM (VALUES
    ('crm_cust_info', ['cst_id bigint', 'cst_key text', 'cst_firstname text', 'cst_lastname text',
                       'cst_marital_status text', 'cst_gender text', 'cst_create_date date']),
    ('crm_prd_info', ['prd_id bigint', 'prd_key text', 'prd_nm text', 'prd_cost int',
                      'prd_line text', 'prd_start_dt timestamp', 'prd_end_dt timestamp']),
    ('crm_sales_details', ['sls_order_num text', 'sls_prd_key text', 'sls_cust_id bigint',
                           'sls_order_dt int', 'sls_ship_dt int', 'sls_due_dt int',
                           'sls_sales int', 'sls_quantity int', 'sls_price int']),
    ('erp_loc_a101', ['cid text', 'cntry text']),
    ('erp_cust_az12', ['cid text', 'bdate date', 'gen text']),
    ('erp_px_cat_g1v2', ['id text', 'cat text', 'subcat text', 'maintenance text'])
) AS layouts(table_name, spec)
