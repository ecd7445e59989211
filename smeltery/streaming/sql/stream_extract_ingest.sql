SELECT * FROM {{delivered_sales_lines}}
