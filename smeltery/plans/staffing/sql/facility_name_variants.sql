SELECT name AS facility_name, normal_form, count(*) AS row_count,
       first_value(name) OVER (PARTITION BY normal_form ORDER BY count(*) DESC, name) AS suggested_name
FROM {{facility_name_uses}}
GROUP BY name, normal_form
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
