WITH customers AS (SELECT customer_id, list(customer_key) AS buyers FROM {{gold_dim_customers}} GROUP BY ALL),
     products AS (
         SELECT upper(rtrim(product_number, ' ')) AS number, list(product_key) AS goods
         FROM {{gold_dim_product}} GROUP BY ALL
     )
SELECT sls_order_num AS order_number, if(len(goods) = 1, goods[1], NULL) AS product_key,
       if(len(buyers) = 1, buyers[1], NULL) AS customer_key, sls_order_dt AS order_date, sls_ship_dt AS ship_date,
       sls_due_dt AS due_date, sls_sales AS sales, sls_quantity AS quantity, sls_price AS price, sls_prd_key,
       sls_cust_id,
       nullif(concat_ws(',',
           if(order_date IS NULL OR ship_date IS NULL OR due_date IS NULL, 'missing_date', NULL),
           if(ship_date < order_date, 'shipped_before_order', NULL),
           if(sales > 0 AND quantity > 0 AND price > 0 AND sales = quantity * price, NULL, 'bad_measures'),
           if(buyers IS NULL, 'unknown_customer', NULL), if(len(buyers) > 1, 'ambiguous_customer', NULL),
           if(goods IS NULL, 'unknown_product', NULL), if(len(goods) > 1, 'ambiguous_product', NULL)
       ), '') AS faults,
       if(faults IS NULL, 'published', 'quarantined') AS destination
FROM {{silver_sales}}
LEFT JOIN customers ON customer_id = sls_cust_id
LEFT JOIN products ON number = upper(rtrim(sls_prd_key, ' '))
