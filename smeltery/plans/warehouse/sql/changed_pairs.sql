-- The rows of a table named pairs whose two values differ, counted.
SELECT old_value, new_value, count(*) AS row_count
FROM pairs AS p(old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
