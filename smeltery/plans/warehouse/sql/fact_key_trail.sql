SELECT order_number, customer_key, customer_id, product_key, product_id
FROM {{described_facts}} LEFT JOIN {{gold_dim_product}} USING (product_key)
