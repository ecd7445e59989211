WITH cleaned_demographics AS {{silver_demographics}}
FROM {{customer_dimension}}
