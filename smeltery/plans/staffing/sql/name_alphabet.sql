-- levenshtein() counts bytes, so each character in a table of names gets a one-byte stand-in.
SELECT string_agg(letter, '' ORDER BY code) AS letters,
       string_agg(chr(code::INT), '' ORDER BY code) AS stand_ins
FROM (SELECT letter, row_number() OVER () AS code
      FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM names))
