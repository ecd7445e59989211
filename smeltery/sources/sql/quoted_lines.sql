-- Delivered lines split by CSV quoting rules; fields is null where the quotes are broken.
SELECT file_name, line_no, target_table,
       CASE WHEN regexp_full_match(body, '((?:"(?:[^"]|"")*"|[^",]*),)+') THEN
           [CASE WHEN starts_with(token, '"') THEN replace(token[2:-2], '""', '"')
                 ELSE nullif(token, '') END
            FOR token IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM (SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS body FROM extract_lines)
WHERE target_table IN ('heart_data', 'medical_services')
