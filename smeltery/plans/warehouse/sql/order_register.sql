SELECT row_number() OVER (ORDER BY order_date NULLS LAST, order_number) AS order_key, *
FROM (
    SELECT upper(rtrim(sls_order_num, ' ')) AS order_number, min(sls_order_dt) AS order_date,
           sum(sls_sales)::BIGINT AS sales
    FROM {{silver_sales}} WHERE sls_order_num IS NOT NULL GROUP BY ALL
)
