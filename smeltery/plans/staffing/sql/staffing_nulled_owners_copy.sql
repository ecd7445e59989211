SELECT * REPLACE (if(trim(type_of_control, ' ') = '', NULL, type_of_control) AS type_of_control)
FROM hospital_staffing
