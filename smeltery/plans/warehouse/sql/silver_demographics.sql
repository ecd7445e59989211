SELECT regexp_replace(cid, '^NAS', '', 'i') AS cid,
       if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
       coalesce(label, 'n/a') AS gen, TIMESTAMP '2025-01-01' AS dwh_create_time
FROM erp_cust_az12 LEFT JOIN {{code_labels}} ON coded_column = 'gen' AND code = upper(trim(gen, ' '))
