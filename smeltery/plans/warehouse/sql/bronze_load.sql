SELECT c.table_name, c.column_name, count(line_no) AS row_count,
       count(line_no) - count(fields[place]) AS null_count,
       count(DISTINCT CASE WHEN kind = 'text' THEN fields[place]
                           WHEN kind LIKE '%int' THEN try_cast(fields[place] AS BIGINT)::TEXT
                           ELSE try_cast(fields[place] AS TIMESTAMP)::TEXT END) AS distinct_count
FROM {{raw_columns}} c LEFT JOIN {{judged_lines}} ON target_table = c.table_name AND reason IS NULL
GROUP BY ALL
