SELECT * FROM crm_sales_details ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
