SELECT COLUMNS('^sls_') FROM {{repaired_sales}} WHERE was_invalid
