SELECT f.*, customer_id, country, gender, product_number, category
FROM {{gold_fact_sales}} f
LEFT JOIN {{gold_dim_customers}} USING (customer_key)
LEFT JOIN {{gold_dim_product}} USING (product_key)
