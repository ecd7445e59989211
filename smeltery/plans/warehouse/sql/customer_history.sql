SELECT *, lead(cst_create_date) OVER (
              PARTITION BY cst_id
              ORDER BY cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                       cst_lastname NULLS FIRST, cst_marital_status, cst_gender
          ) - 1 AS valid_until
FROM {{customer_versions}}
