WITH pairs AS (SELECT prd_key, prd_key[7:] FROM crm_prd_info)
SELECT *, translate(old_value[:5], '-', '_') AS cat_id FROM {{changed_pairs}}
