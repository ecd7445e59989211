SELECT * EXCLUDE (file_name, line_no) FROM {{delivered_sales_lines}}
