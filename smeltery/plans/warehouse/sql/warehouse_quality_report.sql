SELECT check_name, bronze.findings AS bronze_findings, silver.findings AS silver_findings,
       silver.findings = 0 AS passed
FROM (WITH customers AS (FROM crm_cust_info), products AS (FROM crm_prd_info),
           sales AS (FROM crm_sales_details), demographics AS (FROM erp_cust_az12)
      FROM {{layer_findings}}) bronze
JOIN (WITH customers AS {{silver_customers}}, products AS {{silver_products}},
           sales AS {{silver_sales}}, demographics AS {{silver_demographics}}
      FROM {{layer_findings}}) silver USING (check_name)
