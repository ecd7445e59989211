FROM (SELECT sno, age, gender, duration_of_stay, dm, htn FROM heart_data)
WHERE age::TEXT || gender || duration_of_stay::TEXT || dm || htn IS NULL
