SELECT column_name, value, count(*) AS row_count
FROM medical_services UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (patient_id))))
GROUP BY ALL
