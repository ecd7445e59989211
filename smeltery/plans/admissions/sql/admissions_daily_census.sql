WITH present AS (
    SELECT DISTINCT mrd_no, unnest(generate_series(admitted, discharged, INTERVAL 1 DAY))::DATE AS day
    FROM {{admissions_readmissions}}
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS census_date FROM present
)
SELECT census_date, count(today.day) AS patients, patients - count(eve.day) AS arrivals,
       patients - count(morrow.day) AS departures
FROM calendar
LEFT JOIN present today ON today.day = census_date
LEFT JOIN present eve ON eve.mrd_no = today.mrd_no AND eve.day = census_date - 1
LEFT JOIN present morrow ON morrow.mrd_no = today.mrd_no AND morrow.day = census_date + 1
GROUP BY census_date
