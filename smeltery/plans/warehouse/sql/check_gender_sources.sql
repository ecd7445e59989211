SELECT cst_gender AS crm_gender, gen AS erp_gender,
       coalesce(nullif(cst_gender, 'n/a'), gen, 'n/a') AS resolved_gender, count(*) AS pair_count
FROM {{silver_customers}}
LEFT JOIN {{silver_demographics}} ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
GROUP BY ALL
