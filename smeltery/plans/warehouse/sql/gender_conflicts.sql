SELECT DISTINCT cst_id, cst_gender, gen FROM {{customer_sources}}
WHERE nullif(cst_gender, 'n/a') <> nullif(gen, 'n/a')
