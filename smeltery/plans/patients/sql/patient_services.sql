FROM patient JOIN medical_services USING (patient_id)
