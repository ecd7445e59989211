SELECT layer, prd_id, prd_key, prd_start_dt, prd_end_dt
FROM (SELECT 'bronze' AS layer, * FROM crm_prd_info
      UNION ALL BY NAME SELECT 'silver' AS layer, * FROM {{silver_products}})
WHERE prd_end_dt < prd_start_dt
