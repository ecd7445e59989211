SELECT filing.*, row_number() OVER (PARTITION BY filing) AS row_num FROM hospital_staffing filing
