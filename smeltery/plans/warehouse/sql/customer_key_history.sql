SELECT *, row_number() OVER (
              PARTITION BY cst_id
              ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
                       cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                       cst_marital_status DESC NULLS LAST, cst_gender DESC NULLS LAST
          ) AS flag_last
FROM crm_cust_info
QUALIFY count(*) OVER (PARTITION BY cst_id) > 1
