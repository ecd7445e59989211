-- Every customer version that has an id, cleaned.
SELECT raw.* REPLACE (trim(cst_firstname, ' ') AS cst_firstname,
                      trim(cst_lastname, ' ') AS cst_lastname,
                      coalesce(m.label, 'n/a') AS cst_marital_status,
                      coalesce(g.label, 'n/a') AS cst_gender)
FROM crm_cust_info raw
LEFT JOIN {{code_labels}} m
    ON m.coded_column = 'cst_marital_status' AND m.code = upper(trim(cst_marital_status, ' '))
LEFT JOIN {{code_labels}} g
    ON g.coded_column = 'cst_gender' AND g.code = upper(trim(cst_gender, ' '))
WHERE cst_id IS NOT NULL
