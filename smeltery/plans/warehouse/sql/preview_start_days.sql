WITH pairs AS (SELECT prd_start_dt, prd_start_dt::DATE FROM crm_prd_info)
FROM {{changed_pairs}}
