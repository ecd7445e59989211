SELECT sls_cust_id AS customer_id, customer_key, count(*) AS line_count,
       sum(sls_sales)::BIGINT AS sales, min(sls_order_dt) AS first_order_date
FROM {{silver_sales}} LEFT JOIN {{customer_stable_keys}} k ON k.customer_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL AND is_new IS NOT FALSE
GROUP BY sls_cust_id, customer_key
