SELECT year, hours_type, count(*) FILTER (county_name = 'Statewide') AS total_rows,
       sum(productive_hours) FILTER (county_name = 'Statewide')::BIGINT AS stated_hours,
       sum(productive_hours) FILTER (county_name <> 'Statewide')::BIGINT AS detail_hours,
       sum(productive_hours) FILTER (county_name IS NULL)::BIGINT AS unassigned_hours,
       stated_hours - detail_hours AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT DISTINCT * FROM hospital_staffing)
GROUP BY year, hours_type
