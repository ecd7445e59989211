SELECT DISTINCT * FROM hospital_staffing
