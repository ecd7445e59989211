SELECT * FROM {{changed_codes}} WHERE column_name IN ('cst_marital_status', 'cst_gender')
