WITH delivered AS (
    SELECT *, coalesce(len(fields) = 11, false) AS well_formed,
           if(well_formed, fields[1], NULL) AS patient_id
    FROM {{quoted_lines}} WHERE target_table = 'medical_services'
)
SELECT file_name, line_no, 'malformed' AS violation, patient_id FROM delivered WHERE NOT well_formed
UNION ALL
SELECT file_name, line_no, 'null_value', patient_id
FROM delivered WHERE well_formed AND list_count(fields) < 11
UNION ALL
SELECT file_name, line_no, 'repeated_key', patient_id
FROM delivered QUALIFY count(patient_id) OVER (PARTITION BY patient_id) > 1
UNION ALL
SELECT file_name, line_no, 'existing_key', patient_id
FROM delivered SEMI JOIN medical_services USING (patient_id)
