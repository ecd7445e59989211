SELECT row_number() OVER (ORDER BY name NULLS LAST) AS line_no, name AS facility_name,
       count(*) AS row_count, count(DISTINCT spelling) AS raw_spellings
FROM (SELECT trim(facility_name, ' ') AS name, facility_name AS spelling FROM hospital_staffing)
GROUP BY name
