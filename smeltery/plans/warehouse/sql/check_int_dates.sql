SELECT column_name, nullif(day, 0) AS bad_value,
       CASE WHEN day < 1 THEN 'not_positive'
            WHEN length(day::TEXT) <> 8 THEN 'wrong_length'
            WHEN try_strptime(day::TEXT, '%Y%m%d') IS NULL THEN 'no_such_day' END AS reason,
       count(*) AS row_count
FROM crm_sales_details UNPIVOT (day FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE reason IS NOT NULL
GROUP BY ALL
