WITH readings AS (
    SELECT column_name AS lab, coalesce(trim(value, ' '), '') AS entry,
           if(regexp_full_match(entry, '[0-9]{1,9}(\.[0-9]{1,9})?'), try_cast(entry AS DOUBLE), NULL)
               AS reading
    FROM {{admission_cells}}
), scored AS (
    SELECT *, (reading - avg(reading) OVER same_lab) / nullif(stddev_samp(reading) OVER same_lab, 0) AS z
    FROM readings WINDOW same_lab AS (PARTITION BY lab)
)
SELECT lab, count(*) FILTER (entry = '') AS missing_count,
       count(*) FILTER (entry <> '' AND reading IS NULL) AS unreadable_count,
       count(reading) AS numeric_count, min(reading) AS min_value, max(reading) AS max_value,
       avg(reading) AS mean_value, stddev_samp(reading) AS stddev_value,
       count(*) FILTER (abs(z) > 3) AS outlier_count
FROM (SELECT unnest(['hb', 'tlc', 'platelets', 'glucose', 'urea', 'creatinine', 'bnp', 'ef']) AS lab)
LEFT JOIN scored USING (lab)
GROUP BY lab
