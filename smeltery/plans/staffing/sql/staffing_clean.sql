SELECT filings.* REPLACE (name AS facility_name)
FROM (SELECT DISTINCT * FROM hospital_staffing) filings
LEFT JOIN {{standard_names}} ON raw_name = facility_name
