SELECT DISTINCT ON (cst_id) *, TIMESTAMP '2025-01-01' AS dwh_create_time
FROM {{customer_versions}}
ORDER BY cst_id, cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
         cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
         cst_marital_status DESC, cst_gender DESC
