SELECT (3 - grouping(order_year) - grouping(country) - grouping(category))::INT AS depth,
       order_year, country, category, count(*) AS line_count,
       count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count,
       sum(sales)::BIGINT AS sales, sum(quantity)::BIGINT AS quantity
FROM (SELECT *, year(order_date)::INT AS order_year FROM {{described_facts}})
GROUP BY ROLLUP (order_year, country, category)
HAVING line_count > 0
