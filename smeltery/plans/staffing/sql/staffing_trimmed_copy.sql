SELECT * REPLACE (trim(facility_name, ' ') AS facility_name) FROM hospital_staffing
