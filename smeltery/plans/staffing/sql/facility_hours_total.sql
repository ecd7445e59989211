SELECT sum(productive_hours) FILTER (county_name <> 'Statewide')::BIGINT AS productive_hours
FROM hospital_staffing
