WITH pairs AS (SELECT sls_prd_key, upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details)
FROM {{changed_pairs}}
