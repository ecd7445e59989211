WITH RECURSIVE stays AS (
    SELECT coalesce(list(duration_of_stay), []) AS days FROM heart_data WHERE duration_of_stay IS NOT NULL
), passes(round_no, days, before) AS (
    SELECT 1, days, -1::BIGINT FROM stays
    UNION ALL
    SELECT round_no + 1, [d FOR d IN days IF (abs(d - mean) > 3 * deviation) IS NOT TRUE], len(days)
    FROM (SELECT *, list_avg(days) AS mean, list_stddev_samp(days) AS deviation FROM passes)
    WHERE len(days) <> before
)
SELECT round_no, len(days) AS rows_in, list_min(days) AS min_stay, list_max(days) AS max_stay,
       list_avg(days) AS mean_stay, list_stddev_samp(days) AS stddev_stay,
       rows_in - lead(rows_in) OVER (ORDER BY round_no) AS rows_removed
FROM passes
QUALIFY rows_removed IS NOT NULL
