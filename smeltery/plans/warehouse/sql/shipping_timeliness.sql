SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS line_count,
       count(*) FILTER (delay < 0) AS shipped_before_order,
       count(*) FILTER (sls_ship_dt > sls_due_dt) AS shipped_late,
       avg(delay) FILTER (delay >= 0) AS mean_delay,
       median(delay) FILTER (delay >= 0) AS median_delay
FROM (SELECT *, sls_ship_dt - sls_order_dt AS delay FROM {{silver_sales}})
GROUP BY ALL
