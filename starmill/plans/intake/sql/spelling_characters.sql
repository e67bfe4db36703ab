-- One single-byte stand-in for each character of store names and categories, because DuckDB's
-- levenshtein counts bytes. Holds for up to 127 distinct characters.
SELECT coalesce(string_agg(c, '' ORDER BY n), '') AS originals,
       coalesce(string_agg(chr(n::INT), '' ORDER BY n), '') AS stand_ins
FROM (
    SELECT c, row_number() OVER (ORDER BY c) AS n
    FROM (
        SELECT DISTINCT unnest(string_split(t, '')) AS c
        FROM (SELECT match_key AS t FROM clean_order
              UNION SELECT category_spelling FROM clean_order
              UNION SELECT match_key FROM registered_store)
        WHERE t <> ''
    )
)
