SELECT *, lead(prd_cost) OVER later AS next_cost, first_value(prd_cost IGNORE NULLS) OVER later AS next_stated_cost
FROM (SELECT prd_key, prd_start_dt, prd_cost FROM crm_prd_info)
WINDOW later AS (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_cost NULLS FIRST
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
