SELECT *, if(row_number() OVER (PARTITION BY patient_id ORDER BY age, readmis) = 1, 'Unique', 'Duplicate')
              AS duplicate_status
FROM patient
