SELECT sno, duration_of_stay, (duration_of_stay - mean) / nullif(deviation, 0) AS z_score
FROM heart_data,
     (SELECT avg(duration_of_stay) AS mean, stddev_samp(duration_of_stay) AS deviation FROM heart_data)
