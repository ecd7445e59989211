SELECT *, county_name IS NOT DISTINCT FROM 'Statewide' AS is_total
FROM hospital_staffing
WHERE coalesce(trim(facility_name, ' '), '') = ''
