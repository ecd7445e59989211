SELECT target_table, file_name,
       count(line_no) - count(reason) AS loaded_lines, count(reason) AS rejected_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       CASE WHEN loaded_lines + rejected_lines = 0 THEN 'empty'
            WHEN rejected_lines = 0 THEN 'clean'
            WHEN loaded_lines = 0 THEN 'rejected' ELSE 'partial' END AS status
FROM (SELECT DISTINCT target_table, file_name FROM extract_lines)
LEFT JOIN {{judged_lines}} USING (target_table, file_name)
WHERE target_table IN (SELECT table_name FROM {{raw_columns}})
GROUP BY target_table, file_name
