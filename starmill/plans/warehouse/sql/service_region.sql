WITH sheet AS (
    SELECT strip_accents(upper(trim(region_code, ' '))) AS region_code,
           nullif(trim(region_name, ' '), '') AS region_name, nullif(trim(division, ' '), '') AS division,
           replace(trim(households, ' '), '.', '') AS digits
    FROM stg_store_region WHERE trim(region_code, ' ') <> ''
)
SELECT row_number() OVER (ORDER BY region_code) AS region_key, region_code,
       coalesce(first(region_name ORDER BY strip_accents(upper(region_name)) DESC NULLS LAST, region_name DESC),
                'Nao Informado') AS region_name,
       coalesce(first(division ORDER BY strip_accents(upper(division)) DESC NULLS LAST, division DESC),
                'Nao Informado') AS division,
       max(try_cast(digits AS INT)) FILTER (regexp_full_match(digits, '[0-9]{1,9}')) AS households
FROM sheet GROUP BY region_code
