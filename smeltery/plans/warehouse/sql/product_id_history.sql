SELECT *, row_number() OVER (
              PARTITION BY prd_id
              ORDER BY prd_start_dt DESC, prd_key DESC, prd_nm DESC, prd_cost DESC, prd_line DESC,
                       prd_end_dt DESC
          ) AS flag_last
FROM crm_prd_info
QUALIFY count(*) OVER (PARTITION BY prd_id) > 1
