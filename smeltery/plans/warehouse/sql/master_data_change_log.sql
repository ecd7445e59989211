WITH versions AS (
    SELECT 'crm_cust_info' AS table_name, cst_id::TEXT AS history, cst_id::TEXT AS entity_key,
           row_number() OVER (
               PARTITION BY cst_id
               ORDER BY cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                        cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gender NULLS FIRST
           ) AS version_no, cst_create_date AS changed_on,
           ['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gender'] AS names,
           [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gender] AS contents
    FROM (SELECT DISTINCT * FROM crm_cust_info)
    UNION ALL
    SELECT 'crm_prd_info', upper(rtrim(prd_key, ' ')), prd_key,
           row_number() OVER (
               PARTITION BY upper(rtrim(prd_key, ' '))
               ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key, prd_nm NULLS FIRST,
                        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
           ), prd_start_dt::DATE, ['prd_nm', 'prd_cost', 'prd_line'], [prd_nm, prd_cost::TEXT, prd_line]
    FROM (SELECT DISTINCT * FROM crm_prd_info)
), cells AS (SELECT *, unnest(names) AS column_name, unnest(contents) AS new_value FROM versions)
SELECT table_name, entity_key, version_no, column_name, changed_on,
       lag(new_value) OVER (PARTITION BY history, column_name ORDER BY version_no) AS old_value, new_value
FROM cells WHERE history IS NOT NULL
QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
