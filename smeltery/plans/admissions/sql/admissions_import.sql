WITH judged AS (
    SELECT file_name, fields,
           len(fields) = 56 AND list_bool_and(
               [number IS NULL
                OR regexp_full_match(number, '[+-]?[0-9]+') AND try_cast(number AS INT) IS NOT NULL
                FOR number IN [fields[5], fields[10], fields[11]]]
           ) AS sound
    FROM {{quoted_lines}} WHERE target_table = 'heart_data' AND line_no > 1
), accepted AS (
    SELECT fields AS f FROM judged QUALIFY bool_and(sound IS TRUE) OVER (PARTITION BY file_name)
)
SELECT * FROM heart_data WHERE false
UNION ALL
SELECT f[1], f[2], f[3], f[4], f[5]::INT, f[6], f[7], f[8], f[9], f[10]::INT, f[11]::INT, f[12],
       f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20], f[21], f[22], f[23], f[24], f[25],
       f[26], f[27], f[28], f[29], f[30], f[31], f[32], f[33], f[34], f[35], f[36], f[37], f[38],
       f[39], f[40], f[41], f[42], f[43], f[44], f[45], f[46], f[47], f[48], f[49], f[50], f[51],
       f[52], f[53], f[54], f[55], f[56]
FROM accepted
