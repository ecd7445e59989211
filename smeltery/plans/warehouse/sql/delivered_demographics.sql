SELECT fields[1] AS cid, try_cast(fields[2] AS DATE) AS bdate, fields[3] AS gen
FROM {{judged_lines}} WHERE target_table = 'erp_cust_az12' AND reason IS NULL
