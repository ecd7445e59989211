SELECT * FROM crm_cust_info
WHERE (trim(cst_firstname, ' ') <> '' AND trim(cst_lastname, ' ') <> '') IS NOT TRUE
