WITH filed AS (
    SELECT facility_number AS number, name, count(*) AS filings
    FROM hospital_staffing JOIN {{standard_names}} ON raw_name = facility_name
    WHERE trim(name, ' ') <> '' GROUP BY ALL
), namesakes AS (
    SELECT number, min(number) OVER (PARTITION BY regexp_replace(
               regexp_replace(trim(usual, ' '), ' *([-/,.&]) *', '\1', 'g'), ' +', ' ', 'g'
           )) AS facility_number
    FROM (SELECT number, first(name ORDER BY filings DESC, name) AS usual FROM filed GROUP BY number)
), uses AS (
    SELECT facility_number, name, sum(filings) AS filings
    FROM filed LEFT JOIN namesakes USING (number) GROUP BY ALL
), names AS (
    SELECT name, if(count(facility_number) = 1, min(facility_number), NULL) AS facility_number
    FROM uses GROUP BY name
), standards AS (
    SELECT facility_number, first(name ORDER BY filings DESC, name) AS standard_name
    FROM uses GROUP BY facility_number
), candidates AS (
    SELECT *, name[:cut] AS prefix
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS cut
          FROM names JOIN standards USING (facility_number) WHERE name <> standard_name)
    WHERE cut = length(name) OR regexp_full_match(name[cut:cut + 1], '[^-/,.& ][-/,.& ]')
), safe AS (
    SELECT DISTINCT ON (c.name) c.*
    FROM candidates c
    ANTI JOIN names other
        ON starts_with(other.name, prefix) AND other.facility_number IS DISTINCT FROM c.facility_number
    ORDER BY cut
), spellings AS (
    SELECT number, namesakes.facility_number, name, filings, standard_name, prefix,
           if(names.facility_number IS NULL, 'same_name', 'longer_name') AS reason,
           levenshtein(translate(name, letters, stand_ins), translate(standard_name, letters, stand_ins))::INT
               AS distance
    FROM filed JOIN namesakes USING (number) JOIN standards USING (facility_number) JOIN names USING (name)
    LEFT JOIN (SELECT name, prefix FROM safe) USING (name), {{name_alphabet}}
    WHERE name <> standard_name
)
SELECT (SELECT coalesce(max(rule_no), 0) FROM facility_name_rules) + row_number() OVER (ORDER BY prefix)
           AS rule_no,
       prefix AS name_prefix, standard_name, facility_number, count(DISTINCT name) AS spellings,
       sum(filings)::BIGINT AS row_count, max(distance) AS max_distance,
       bool_or(number <> facility_number) AS spans_numbers, NULL AS uncovered_name, NULL AS reason
FROM spellings WHERE prefix IS NOT NULL
GROUP BY prefix, standard_name, facility_number
UNION ALL
SELECT NULL, NULL, standard_name, number, NULL, filings, distance, NULL, name, reason
FROM spellings WHERE prefix IS NULL
