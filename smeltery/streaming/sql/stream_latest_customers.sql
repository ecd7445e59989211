SELECT * EXCLUDE (dwh_create_time)
FROM {{silver_customers}}
JOIN (SELECT cst_id, count(*) AS versions_seen FROM crm_cust_info GROUP BY cst_id) USING (cst_id)
