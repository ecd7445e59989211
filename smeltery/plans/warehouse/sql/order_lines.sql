SELECT sls_cust_id AS customer_id, sls_prd_key AS product_number, days[1] AS order_date,
       new_sales AS sales
FROM {{repaired_sales}}
