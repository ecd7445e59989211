SELECT CASE WHEN sls_sales IS NOT DISTINCT FROM new_sales THEN 'kept'
            WHEN sls_sales IS NULL THEN 'filled'
            WHEN new_sales IS NULL THEN 'nulled' ELSE 'changed' END AS sales_action,
       CASE WHEN sls_price IS NOT DISTINCT FROM new_price THEN 'kept'
            WHEN sls_price IS NULL THEN 'filled'
            WHEN new_price IS NULL THEN 'nulled' ELSE 'changed' END AS price_action,
       count(*) AS line_count, sum(sls_sales)::BIGINT AS sales_before,
       sum(new_sales)::BIGINT AS sales_after, count(*) FILTER (is_invalid) AS still_invalid
FROM {{repaired_sales}}
GROUP BY ALL
