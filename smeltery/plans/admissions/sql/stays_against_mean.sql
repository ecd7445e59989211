SELECT sno, duration_of_stay, (SELECT avg(duration_of_stay) FROM heart_data) AS mean_stay,
       duration_of_stay - (SELECT avg(duration_of_stay) FROM heart_data) AS excess_days
FROM heart_data
