WITH pairs AS (SELECT sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0) FROM crm_sales_details)
FROM {{changed_pairs}}
