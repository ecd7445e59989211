SELECT column_name, raw_value AS old_value, clean_value AS new_value, row_count
FROM {{warehouse_code_domains}} WHERE raw_value IS DISTINCT FROM clean_value
