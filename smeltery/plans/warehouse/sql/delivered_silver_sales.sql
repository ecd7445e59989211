WITH crm_sales_details AS {{delivered_sales}}
SELECT * REPLACE (TIMESTAMP '2025-01-02' AS dwh_create_time) FROM {{silver_sales}}
