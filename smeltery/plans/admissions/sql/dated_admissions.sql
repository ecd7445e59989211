-- The admissions with their two text dates read.
SELECT * EXCLUDE (days), days[1] AS admitted, days[2] AS discharged
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') AND day NOT LIKE '%0000%'
                 THEN try_strptime(day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END
            FOR day IN [trim(doa, ' '), trim(dod, ' ')]] AS days
    FROM heart_data
)
