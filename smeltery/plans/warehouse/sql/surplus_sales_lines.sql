SELECT line.*, row_number() OVER (PARTITION BY line) AS row_num
FROM crm_sales_details line
QUALIFY row_num >= 2
