SELECT rule_no, name AS facility_name, count(name) AS row_count,
       count(DISTINCT facility_number) AS facilities, min(year) AS first_year, max(year) AS last_year,
       coalesce(name <> standard_name, false) AS would_change
FROM facility_name_rules
LEFT JOIN (SELECT trim(facility_name, ' ') AS name, facility_number, year FROM hospital_staffing)
    ON starts_with(name, name_prefix)
GROUP BY rule_no, name, standard_name
