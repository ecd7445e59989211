SELECT * EXCLUDE (column_name) FROM {{changed_codes}} WHERE column_name = 'cntry'
