SELECT customer_key, customer_id, country, count(f.customer_key) AS line_count,
       count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count,
       count(DISTINCT product_key) AS product_count, coalesce(sum(sales), 0)::BIGINT AS sales,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       max(gap)::INT AS longest_gap_days
FROM {{gold_dim_customers}}
LEFT JOIN (
    SELECT *, nullif(order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date), 0)
                  AS gap
    FROM {{gold_fact_sales}}
) f USING (customer_key)
GROUP BY ALL
