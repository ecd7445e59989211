-- The delivered warehouse data lines with their fields and first fault.
WITH split AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(body, ',')] AS fields
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS body FROM extract_lines)
    WHERE line_no > 1 AND body <> ''
), field_faults AS (
    SELECT split.*, width, place, column_name, fields[place] AS field,
           CASE WHEN field IS NULL THEN NULL
                WHEN kind = 'text' THEN CASE WHEN length(field) > 50 THEN 'too_long' END
                WHEN kind IN ('int', 'bigint') THEN
                    CASE WHEN NOT regexp_full_match(field, '[+-]?[0-9]+')
                           OR try_cast(field AS BIGINT) IS NULL
                           OR kind = 'int' AND try_cast(field AS INT) IS NULL THEN 'bad_integer' END
                WHEN NOT regexp_full_match(field, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                  OR kind = 'date' AND length(field) > 10 OR starts_with(field, '0000')
                  OR try_strptime(field, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NULL THEN 'bad_date'
           END AS fault
    FROM split JOIN {{raw_columns}} ON table_name = target_table
)
SELECT file_name, line_no, target_table,
       CASE WHEN len(fields) <> width THEN 'field_count'
            ELSE arg_min(fault, place) FILTER (fault IS NOT NULL) END AS reason,
       CASE WHEN len(fields) = width
            THEN arg_min(column_name, place) FILTER (fault IS NOT NULL) END AS column_name,
       line_text, fields
FROM field_faults
GROUP BY file_name, line_no, target_table, line_text, fields, width
