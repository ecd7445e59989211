-- The distinct keys on each side of the five joins between the sources.
SELECT * FROM (VALUES
    ('customer_demographics', (SELECT list(cst_key) FROM customers), (SELECT list(cid) FROM demographics)),
    ('customer_location', (SELECT list(cst_key) FROM customers), (SELECT list(cid) FROM locations)),
    ('product_category', (SELECT list(cat_id) FROM products), (SELECT list(id) FROM erp_px_cat_g1v2)),
    ('sales_product', (SELECT list(sls_prd_key) FROM crm_sales_details),
                      (SELECT list(prd_key) FROM products)),
    ('sales_customer', (SELECT list(sls_cust_id::TEXT) FROM crm_sales_details),
                       (SELECT list(cst_id::TEXT) FROM customers))
) AS links(link, left_keys, right_keys)
