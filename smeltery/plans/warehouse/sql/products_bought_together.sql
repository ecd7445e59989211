WITH held AS (
    SELECT DISTINCT upper(rtrim(sls_order_num, ' ')) AS basket,
           min(sls_prd_key) OVER (PARTITION BY upper(rtrim(sls_prd_key, ' '))) AS product
    FROM crm_sales_details WHERE trim(sls_order_num, ' ') <> '' AND trim(sls_prd_key, ' ') <> ''
), counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM held)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b, count(*) * (SELECT count(DISTINCT basket) FROM held) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 3
