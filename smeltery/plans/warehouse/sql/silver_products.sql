SELECT * EXCLUDE (history, started), started::DATE AS prd_start_dt,
       lead(started::DATE) OVER (
           PARTITION BY history
           ORDER BY started NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST,
                    prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost, prd_line
       ) - 1 AS prd_end_dt,
       TIMESTAMP '2025-01-01' AS dwh_create_time
FROM (
    SELECT prd_id, translate(raw.prd_key[:5], '-', '_') AS cat_id, raw.prd_key[7:] AS prd_key, prd_nm,
           coalesce(prd_cost, 0) AS prd_cost, coalesce(label, 'n/a') AS prd_line,
           upper(rtrim(raw.prd_key, ' ')) AS history, prd_start_dt AS started
    FROM crm_prd_info raw
    LEFT JOIN {{code_labels}} ON coded_column = 'prd_line' AND code = upper(trim(prd_line, ' '))
)
