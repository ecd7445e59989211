WITH pairs AS (
    SELECT raw_name, name FROM hospital_staffing JOIN {{standard_names}} ON raw_name = facility_name
)
FROM {{changed_pairs}}
