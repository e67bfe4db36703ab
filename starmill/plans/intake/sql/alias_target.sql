-- Each cleaned alias with the cleaned target of its earliest complete entry.
SELECT names[1] AS alias_key, arg_min(names[2], alias_id) AS target_key
FROM (
    SELECT alias_id, [strip_accents(upper(trim(regexp_replace(replace(n, '/SC', ''), ' +', ' ', 'g'), ' ')))
                      FOR n IN [alias_name, store_name]] AS names
    FROM store_alias
)
WHERE names[1] <> '' AND names[2] <> ''
GROUP BY 1
