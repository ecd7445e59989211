WITH words AS (
    SELECT name, list_filter(regexp_split_to_array(name, '[-/,.& ]'), lambda word: word <> '') AS words
    FROM (SELECT DISTINCT name FROM {{facility_name_uses}})
), places AS (
    SELECT name, place, words[place] AS word, words[:place - 1] || words[place + 1:] AS others
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM words WHERE len(words) >= 2)
)
SELECT s.name AS short_name, l.name AS long_name, s.word AS short_word, l.word AS long_word
FROM places s JOIN places l USING (place, others)
WHERE length(s.word) >= 3 AND starts_with(l.word, s.word) AND l.word <> s.word
