WITH pairs AS (SELECT prd_key[:5], translate(prd_key[:5], '-', '_') FROM crm_prd_info)
FROM {{changed_pairs}}
