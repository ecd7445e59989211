WITH pairs AS (SELECT cid, regexp_replace(cid, '^NAS', '', 'i') FROM erp_cust_az12)
FROM {{changed_pairs}}
