WITH pairs AS (SELECT prd_cost, 0 FROM crm_prd_info WHERE prd_cost IS NULL)
FROM {{changed_pairs}}
