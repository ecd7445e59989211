-- The customer dimension, with the ERP rows of a table named cleaned_demographics.
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST)
           AS customer_key, *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           coalesce(nullif(cst_gender, 'n/a'), gen, 'n/a'), bdate, cst_create_date
    FROM {{silver_customers}}
    LEFT JOIN cleaned_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN {{silver_locations}} l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(cst_key, ' '))
) AS merged(customer_id, customer_number, first_name, last_name, country, marital_status, gender,
            birthdate, create_date)
