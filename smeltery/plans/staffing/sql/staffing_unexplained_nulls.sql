SELECT * FROM hospital_staffing
WHERE nullif(county_name, 'Statewide') IS NOT NULL AND type_of_control IS NULL
