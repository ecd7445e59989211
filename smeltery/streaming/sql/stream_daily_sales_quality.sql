SELECT days[1] AS order_date, count(*) AS line_count, sum(new_sales)::BIGINT AS sales,
       count(*) FILTER (was_invalid) AS bad_measure_lines,
       count(*) FILTER (list_count(days) < 3) AS bad_date_lines
FROM {{repaired_sales}}
GROUP BY ALL
