FROM hospital_staffing WHERE type_of_control IS NULL
