SELECT DISTINCT * FROM (
    SELECT sls_sales, sls_quantity, sls_price, new_sales, new_price
    FROM {{repaired_sales}} WHERE was_invalid
) AS findings(old_sls_sales, sls_quantity, old_sls_price, sls_sales, sls_price)
