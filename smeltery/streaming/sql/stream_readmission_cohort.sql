SELECT * FROM {{readmission_cohort}}
