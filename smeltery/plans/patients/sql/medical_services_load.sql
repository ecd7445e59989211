SELECT * FROM medical_services
UNION ALL
SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11]
FROM (SELECT file_name, fields AS f FROM {{quoted_lines}} WHERE target_table = 'medical_services')
ANTI JOIN {{medical_services_violations}} USING (file_name)
