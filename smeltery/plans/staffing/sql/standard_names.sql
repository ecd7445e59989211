-- Each raw facility name and what trimming and the rules, taken one by one, make of it.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM facility_name_rules
), renaming(raw_name, name, step) AS (
    SELECT DISTINCT facility_name, trim(facility_name, ' '), 0::BIGINT FROM hospital_staffing
    UNION ALL
    SELECT raw_name, if(starts_with(name, name_prefix), standard_name, name), steps.step
    FROM renaming JOIN steps ON steps.step = renaming.step + 1
)
SELECT raw_name, name FROM renaming WHERE step = (SELECT count(*) FROM steps)
