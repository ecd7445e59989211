-- The codes of the source systems and their standard labels.
SELECT * FROM (VALUES
    ('cst_marital_status', 'S', 'Single'), ('cst_marital_status', 'M', 'Married'),
    ('cst_gender', 'F', 'Female'), ('cst_gender', 'M', 'Male'),
    ('gen', 'F', 'Female'), ('gen', 'FEMALE', 'Female'), ('gen', 'M', 'Male'), ('gen', 'MALE', 'Male'),
    ('prd_line', 'M', 'Mountain'), ('prd_line', 'R', 'Road'),
    ('prd_line', 'S', 'Other Sales'), ('prd_line', 'T', 'Touring'),
    ('cntry', 'DE', 'Germany'), ('cntry', 'US', 'United States'), ('cntry', 'USA', 'United States')
) AS labels(coded_column, code, label)
