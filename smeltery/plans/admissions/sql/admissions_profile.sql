WITH per_column AS (
    SELECT column_name, coalesce(sum(row_count) FILTER (value_text IS NULL), 0)::BIGINT AS nulls,
           count(value_rank) AS distinct_values
    FROM (SELECT unnest(['age', 'gender', 'duration_of_stay', 'dm', 'htn']) AS column_name)
    LEFT JOIN {{admissions_value_domains}} USING (column_name)
    GROUP BY column_name
)
SELECT 'duplicates' AS check_name, 'mrd_no,doa,dod' AS column_name,
       count(*) - count(DISTINCT (mrd_no, doa, dod)) AS findings
FROM heart_data
UNION ALL SELECT 'nulls', column_name, nulls FROM per_column
UNION ALL SELECT 'distinct_values', column_name, distinct_values FROM per_column
UNION ALL SELECT 'outliers', 'duration_of_stay', count(*) FROM {{stay_zscore_outliers}}
