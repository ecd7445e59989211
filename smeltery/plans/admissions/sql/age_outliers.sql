SELECT sno, age, (age - mean) / nullif(deviation, 0) AS z_score
FROM heart_data, (SELECT avg(age) AS mean, stddev_samp(age) AS deviation FROM heart_data)
WHERE abs(z_score) > 3
