SELECT p.* EXCLUDE (dwh_create_time), cat, subcat, maintenance
FROM {{silver_products}} p
LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
