-- Every value of the admissions table as text, beside its column's name.
SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM heart_data)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
