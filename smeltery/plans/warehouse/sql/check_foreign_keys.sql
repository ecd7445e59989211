WITH facts AS {{gold_fact_sales}}
SELECT 'dim_customers' AS missing_dimension, *
FROM facts ANTI JOIN {{gold_dim_customers}} USING (customer_key)
UNION ALL
SELECT 'dim_product', * FROM facts ANTI JOIN {{gold_dim_product}} USING (product_key)
