SELECT * FROM (
    SELECT sls_order_num, product_key, customer_key, COLUMNS('^sls_(.*_dt|sales|quantity|price)$')
    FROM {{silver_sales}}
    LEFT JOIN {{gold_dim_product}} ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
    LEFT JOIN {{gold_dim_customers}} ON customer_id = sls_cust_id
) AS keyed(order_number, product_key, customer_key, order_date, ship_date, due_date, sales,
           quantity, price)
