SELECT * FROM {{delivered_products}}
