SELECT coalesce(bad_value, 0) AS old_value, NULL::INT AS new_value, sum(row_count)::BIGINT AS row_count
FROM {{check_int_dates}} GROUP BY bad_value
