SELECT DISTINCT ON (facility_number) facility_number, year, facility_name, county_name, type_of_control
FROM hospital_staffing
WHERE facility_number IS NOT NULL
ORDER BY year DESC, facility_name DESC, county_name DESC, type_of_control DESC
