SELECT translate(cid, '-', '') AS cid,
       coalesce(label, nullif(trim(cntry, ' '), ''), 'n/a') AS cntry,
       TIMESTAMP '2025-01-01' AS dwh_create_time
FROM erp_loc_a101 LEFT JOIN {{code_labels}} ON coded_column = 'cntry' AND code = upper(trim(cntry, ' '))
