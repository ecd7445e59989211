SELECT condition_name, answer = 'Yes' AS has_condition, if(age >= 0, age // 10 * 10, NULL) AS age_band,
       count(*) AS patients, count(*) FILTER (readmis = 'Yes') AS readmitted,
       readmitted / patients AS readmission_rate
FROM (SELECT DISTINCT * FROM patient)
JOIN (FROM medical_services
      UNPIVOT (answer FOR condition_name IN (COLUMNS(* EXCLUDE (patient_id, services)))))
    USING (patient_id)
WHERE readmis IN ('Yes', 'No') AND answer IN ('Yes', 'No')
GROUP BY condition_name, has_condition, age_band
