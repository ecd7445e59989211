WITH renamed AS (
    SELECT facility_number, name AS facility_name
    FROM hospital_staffing filing JOIN {{standard_names}} ON raw_name = filing.facility_name
)
SELECT * FROM (WITH hospital_staffing AS (FROM renamed) FROM {{facility_name_variants}})
