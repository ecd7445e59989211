WITH totals AS (
    SELECT county_name, hours_type, year, count(DISTINCT facility_number) AS facilities,
           sum(productive_hours)::BIGINT AS total_hours
    FROM (SELECT DISTINCT * FROM hospital_staffing)
    WHERE year IS NOT NULL AND county_name <> 'Statewide'
    GROUP BY ALL
)
SELECT t.*, t.total_hours - earlier.total_hours AS hours_change,
       t.total_hours / nullif(sum(t.total_hours) OVER (PARTITION BY t.hours_type, t.year), 0)
           AS state_share
FROM totals t
LEFT JOIN totals earlier ON earlier.county_name = t.county_name AND earlier.year = t.year::BIGINT - 1
    AND earlier.hours_type IS NOT DISTINCT FROM t.hours_type
