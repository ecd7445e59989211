SELECT patient.*, 'Yes' AS back_pain
FROM patient
WHERE readmis = 'Yes' AND patient_id IN (SELECT patient_id FROM medical_services WHERE back_pain = 'Yes')
