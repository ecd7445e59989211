SELECT country, row_number() OVER (PARTITION BY country ORDER BY sales DESC, product_key)::INT
           AS sales_rank,
       product_key, product_number, product_name, sales
FROM (SELECT country, product_key, sum(sales)::BIGINT AS sales
      FROM {{described_facts}} WHERE sales IS NOT NULL GROUP BY ALL)
JOIN {{gold_dim_product}} USING (product_key)
QUALIFY sales_rank <= 10
