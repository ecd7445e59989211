SELECT rule_no, hospital_staffing.*
FROM hospital_staffing JOIN facility_name_rules ON starts_with(facility_name, name_prefix)
