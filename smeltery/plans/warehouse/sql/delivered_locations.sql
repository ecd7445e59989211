SELECT fields[1] AS cid, fields[2] AS cntry
FROM {{judged_lines}} WHERE target_table = 'erp_loc_a101' AND reason IS NULL
