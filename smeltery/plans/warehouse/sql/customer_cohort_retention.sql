WITH lines AS (
    SELECT sls_cust_id, sls_sales, sls_order_dt,
           date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM {{silver_sales}}
    WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM {{silver_customers}})
), sizes AS (
    SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT *, sum(sales) OVER (PARTITION BY cohort_month ORDER BY months_since)::BIGINT AS cumulative_sales
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INT AS months_since, cohort_size,
           count(DISTINCT sls_cust_id) AS active_customers, active_customers / cohort_size AS retention,
           coalesce(sum(sls_sales), 0)::BIGINT AS sales
    FROM lines JOIN sizes USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size
)
