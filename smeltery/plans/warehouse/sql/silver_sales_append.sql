SELECT * FROM {{silver_sales}}
UNION ALL
SELECT * FROM {{delivered_silver_sales}}
