SELECT *, row_number() OVER (
              PARTITION BY prd_key
              ORDER BY prd_start_dt DESC, prd_id DESC, prd_nm DESC, prd_cost DESC, prd_line DESC,
                       prd_end_dt DESC
          ) AS flag_last
FROM crm_prd_info
