WITH pairs AS (SELECT sls_price, -sls_price::BIGINT FROM crm_sales_details WHERE sls_price < 0)
FROM {{changed_pairs}}
