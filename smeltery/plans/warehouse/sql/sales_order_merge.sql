WITH later AS (SELECT * FROM {{delivered_silver_sales}} WHERE sls_order_num IS NOT NULL)
SELECT * FROM {{silver_sales}} earlier
ANTI JOIN later ON upper(rtrim(later.sls_order_num, ' ')) = upper(rtrim(earlier.sls_order_num, ' '))
UNION ALL
SELECT * FROM later
