SELECT length(sls_order_dt::TEXT)::INT AS characters, count(*) AS row_count
FROM crm_sales_details GROUP BY ALL
