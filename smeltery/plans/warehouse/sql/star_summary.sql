SELECT (SELECT count(*) FROM {{gold_dim_customers}}) AS customer_rows,
       (SELECT count(*) FROM {{gold_dim_product}}) AS product_rows,
       count(*) AS fact_rows,
       count(*) - count(customer_key) AS facts_without_customer,
       count(*) - count(product_key) AS facts_without_product,
       sum(sales)::BIGINT AS total_sales
FROM {{gold_fact_sales}}
