SELECT facility_name FROM hospital_staffing GROUP BY ALL
