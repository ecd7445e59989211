SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name
           ORDER BY if(column_name = 'age', try_cast(value AS INT), 0) NULLS LAST,
                    if(column_name = 'duration_of_stay', try_cast(value AS INT), 0) DESC NULLS FIRST,
                    value NULLS LAST
       ) AS value_rank,
       value AS value_text, count(*) AS row_count
FROM {{admission_cells}}
WHERE column_name IN ('age', 'gender', 'duration_of_stay', 'dm', 'htn')
GROUP BY column_name, value
