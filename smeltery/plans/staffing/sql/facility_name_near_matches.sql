WITH names AS (
    SELECT name, list(DISTINCT facility_number) AS numbers FROM {{facility_name_uses}} GROUP BY name
), coded AS (
    SELECT name, numbers, translate(name, letters, stand_ins) AS bytes FROM names, {{name_alphabet}}
)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.bytes, b.bytes)::INT AS distance,
       list_has_any(a.numbers, b.numbers) AS same_facility
FROM coded a JOIN coded b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
WHERE distance <= 2
