WITH filings AS (
    SELECT * FROM hospital_staffing
    WHERE facility_number IS NOT NULL AND year IS NOT NULL AND county_name IS DISTINCT FROM 'Statewide'
)
SELECT DISTINCT ON (gap.facility_number, gap.year)
       gap.*, donor.type_of_control AS filled_control, donor.year AS donor_year
FROM (SELECT facility_number, year, count(*) AS null_rows
      FROM filings WHERE type_of_control IS NULL GROUP BY ALL) gap
LEFT JOIN filings donor
    ON donor.facility_number = gap.facility_number AND trim(donor.type_of_control, ' ') <> ''
ORDER BY abs(donor.year::BIGINT - gap.year), donor.year, donor.type_of_control
