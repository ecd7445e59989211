SELECT upper(rtrim(sls_order_num, ' ')) AS order_number, count(DISTINCT sls_cust_id) AS customers,
       count(*) - count(sls_cust_id) AS lines_without_customer
FROM crm_sales_details WHERE sls_order_num IS NOT NULL
GROUP BY ALL HAVING customers + sign(lines_without_customer) > 1
