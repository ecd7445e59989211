WITH later AS {{delivered_products}},
     all_versions AS (
         SELECT * FROM crm_prd_info earlier
         ANTI JOIN later
             ON upper(rtrim(later.prd_key, ' ')) IS NOT DISTINCT FROM upper(rtrim(earlier.prd_key, ' '))
             AND later.prd_start_dt IS NOT DISTINCT FROM earlier.prd_start_dt
         UNION ALL
         SELECT * FROM later
     )
SELECT * EXCLUDE (dwh_create_time)
FROM (WITH crm_prd_info AS (FROM all_versions) FROM {{silver_products}})
