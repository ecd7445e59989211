SELECT sno, mrd_no, admitted, discharged, duration_of_stay,
       (discharged - admitted + 1)::INT AS computed_stay,
       CASE WHEN admitted IS NULL OR discharged IS NULL THEN 'unreadable_date'
            WHEN discharged < admitted THEN 'reversed_dates'
            WHEN duration_of_stay IS NULL THEN 'missing_stay'
            WHEN duration_of_stay <> computed_stay THEN 'stay_mismatch' END AS problem
FROM {{dated_admissions}}
WHERE problem IS NOT NULL
