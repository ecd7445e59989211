SELECT c.column_name, count(cell.column_name) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       (null_count + blank_count) / nullif(row_count, 0) AS missing_share
FROM (DESCRIBE heart_data) c LEFT JOIN {{admission_cells}} cell ON cell.column_name = c.column_name
GROUP BY c.column_name
