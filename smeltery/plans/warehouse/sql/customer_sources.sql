SELECT c.* EXCLUDE (dwh_create_time), bdate, gen, cntry
FROM {{silver_customers}} c
LEFT JOIN {{silver_demographics}} d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(cst_key, ' '))
LEFT JOIN {{silver_locations}} l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(cst_key, ' '))
