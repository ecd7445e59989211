SELECT raw.*, clean.* EXCLUDE (year)
FROM (SELECT year, count(*) AS raw_rows, count(DISTINCT facility_name) AS raw_names
      FROM hospital_staffing GROUP BY year) raw
JOIN (
    SELECT year, count(*) AS clean_rows, count(DISTINCT facility_name) AS clean_names,
           count(*) - count(nullif(facility_name, '')) AS blank_name_rows,
           count(*) FILTER (county_name = 'Statewide') AS statewide_rows,
           count(*) - count(type_of_control) AS null_control_rows,
           count(nullif(county_name, 'Statewide')) FILTER (type_of_control IS NULL)
               AS unexplained_null_rows
    FROM {{staffing_clean}} GROUP BY year
) clean ON raw.year IS NOT DISTINCT FROM clean.year
