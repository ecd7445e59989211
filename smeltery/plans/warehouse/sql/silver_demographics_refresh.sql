SELECT regexp_replace(cid, '^NAS', '', 'i') AS cid,
       if(bdate <= DATE '2025-01-02', bdate, NULL) AS bdate,
       coalesce(label, 'n/a') AS gen, TIMESTAMP '2025-01-02' AS dwh_create_time
FROM {{delivered_demographics}}
LEFT JOIN {{code_labels}} ON coded_column = 'gen' AND code = upper(trim(gen, ' '))
