SELECT sls_order_num, sls_sales - due AS excess, excess / nullif(due, 0) AS share
FROM (SELECT *, sls_quantity::BIGINT * sls_price AS due FROM crm_sales_details)
WHERE excess <> 0
