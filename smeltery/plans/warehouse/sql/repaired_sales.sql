-- Raw sales lines beside their dates and repaired measures.
SELECT *,
       [CASE WHEN day BETWEEN 10000000 AND 99999999 THEN try_strptime(day::TEXT, '%Y%m%d')::DATE END
        FOR day IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days,
       sls_quantity * abs(sls_price::BIGINT) AS expected,
       if(sls_sales > 0 AND (sls_sales = expected) IS NOT FALSE, sls_sales, expected) AS new_sales,
       if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS new_price,
       (least(sls_sales, sls_quantity, sls_price) > 0
        AND sls_sales = sls_quantity::BIGINT * sls_price) IS NOT TRUE AS was_invalid,
       (least(new_sales, sls_quantity, new_price) > 0
        AND new_sales = sls_quantity * new_price) IS NOT TRUE AS is_invalid
FROM crm_sales_details
