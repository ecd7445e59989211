SELECT * FROM {{customer_key_history}} WHERE flag_last = 1
UNION ALL
SELECT *, 1 FROM crm_cust_info QUALIFY count(*) OVER (PARTITION BY cst_id) = 1
