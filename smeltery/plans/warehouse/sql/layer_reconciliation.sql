WITH amounts AS (
    SELECT 'bronze' AS layer, days[1] AS day, sls_sales AS amount FROM {{repaired_sales}}
    UNION ALL SELECT 'silver', sls_order_dt, sls_sales FROM {{silver_sales}}
    UNION ALL SELECT 'gold', order_date, sales FROM {{gold_fact_sales}}
)
SELECT date_trunc('month', day)::DATE AS order_month,
       count(*) FILTER (layer = 'bronze') AS bronze_rows,
       sum(amount) FILTER (layer = 'bronze')::BIGINT AS bronze_amount,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       sum(amount) FILTER (layer = 'silver')::BIGINT AS silver_amount,
       count(*) FILTER (layer = 'gold') AS gold_rows,
       sum(amount) FILTER (layer = 'gold')::BIGINT AS gold_amount,
       gold_rows = silver_rows AND gold_amount IS NOT DISTINCT FROM silver_amount AS balanced
FROM amounts
GROUP BY order_month
