SELECT * FROM erp_cust_az12 WHERE bdate > current_date
