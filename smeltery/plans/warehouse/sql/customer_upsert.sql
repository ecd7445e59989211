WITH all_versions AS (FROM crm_cust_info UNION ALL FROM {{delivered_customers}}),
     earlier AS {{silver_customers}},
     later AS (WITH crm_cust_info AS (FROM all_versions) FROM {{silver_customers}}),
     compared AS (
         SELECT later.*, CASE WHEN earlier.cst_id IS NULL THEN 'inserted'
                              WHEN earlier IS DISTINCT FROM later THEN 'updated'
                              ELSE 'unchanged' END AS merge_action
         FROM later LEFT JOIN earlier ON earlier.cst_id = later.cst_id
     )
SELECT * REPLACE (if(merge_action = 'unchanged', dwh_create_time, TIMESTAMP '2025-01-02')
                  AS dwh_create_time)
FROM compared
