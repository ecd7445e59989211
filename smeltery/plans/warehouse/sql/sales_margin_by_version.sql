WITH costed AS (
    SELECT DISTINCT ON (line) sls_order_dt, cat_id, sls_sales,
           sls_quantity::BIGINT * prd_cost AS line_cost
    FROM (SELECT *, row_number() OVER () AS line FROM {{silver_sales}})
    LEFT JOIN {{silver_products}}
        ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
        AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
    ORDER BY line, prd_start_dt DESC, prd_id DESC NULLS LAST, cat_id DESC, prd_cost DESC
)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, cat_id, count(*) AS line_count,
       sum(sls_sales)::BIGINT AS sales, sum(line_cost)::BIGINT AS cost,
       sum(sls_sales - line_cost)::BIGINT AS margin
FROM costed
GROUP BY ALL
