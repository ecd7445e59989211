WITH pairs AS (SELECT cid, translate(cid, '-', '') FROM erp_loc_a101)
FROM {{changed_pairs}}
