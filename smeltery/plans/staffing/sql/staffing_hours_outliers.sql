SELECT facility_number, year, hours_type, productive_hours_per_adjusted_patient_day AS hours_per_day,
       (hours_per_day - avg(hours_per_day) OVER peers) / stddev_samp(hours_per_day) OVER peers
           AS z_score
FROM (SELECT DISTINCT * FROM hospital_staffing)
WHERE county_name <> 'Statewide' AND isfinite(hours_per_day)
WINDOW peers AS (PARTITION BY year, hours_type)
QUALIFY abs(z_score) > 3 AND count(DISTINCT hours_per_day) OVER peers > 1
