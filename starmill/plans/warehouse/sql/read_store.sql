-- Registry rows of either origin, with each field read by its rule.
WITH raw AS (
    SELECT 'registry' AS origin, * FROM stg_store
    UNION ALL BY NAME SELECT 'extract' AS origin, * FROM stg_store_extract
), prepared AS (
    SELECT *, [CASE WHEN regexp_full_match(replace(trim(t, ' '), '.', ''), '[0-9]{1,9}')
                    THEN try_cast(replace(t, '.', '') AS INT) END FOR t IN [population, sales_area]] AS numbers
    FROM raw
)
SELECT origin, extract_id, extracted_at, store_code,
       nullif(strip_accents(upper(trim(regexp_replace(replace(store_name, '/SC', ''), ' +', ' ', 'g'), ' '))), '')
           AS match_key,
       coalesce(nullif(trim(store_name, ' '), ''), 'Nao Informado') AS store_name,
       coalesce(nullif(trim(city, ' '), ''), 'Nao Informado') AS city,
       coalesce(nullif(trim(state_code, ' '), ''), 'N/I') AS state_code,
       coalesce(nullif(trim(macro_region, ' '), ''), 'Nao Informado') AS macro_region,
       numbers[1] AS population, numbers[2] AS sales_area,
       CASE WHEN numbers[2] < 150 THEN 'Pequena' WHEN numbers[2] <= 400 THEN 'Media'
            WHEN numbers[2] > 400 THEN 'Grande' ELSE 'Nao Informado' END AS store_size,
       coalesce(nullif(trim(tier, ' '), ''), 'Nao Informado') AS tier,
       coalesce(nullif(trim(store_format, ' '), ''), 'Nao Informado') AS store_format
FROM prepared
