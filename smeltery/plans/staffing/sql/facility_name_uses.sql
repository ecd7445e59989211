-- The number, trimmed name and spacing-free name of every filing that has a name.
SELECT facility_number, trim(facility_name, ' ') AS name,
       regexp_replace(regexp_replace(name, ' *([-/,.&]) *', '\1', 'g'), ' +', ' ', 'g') AS normal_form
FROM hospital_staffing
WHERE name <> ''
