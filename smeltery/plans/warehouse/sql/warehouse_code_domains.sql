WITH spellings AS (
    SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value FROM crm_cust_info
    UNION ALL SELECT 'cst_gender', cst_gender FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
)
SELECT column_name, raw_value,
       coalesce(label, if(column_name = 'cntry', nullif(trim(raw_value, ' '), ''), NULL), 'n/a')
           AS clean_value,
       count(*) AS row_count
FROM spellings
LEFT JOIN {{code_labels}} ON coded_column = column_name AND code = upper(trim(raw_value, ' '))
GROUP BY ALL
