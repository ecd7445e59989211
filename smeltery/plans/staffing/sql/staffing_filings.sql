FROM hospital_staffing
