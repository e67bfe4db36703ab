SELECT strip_accents(upper(trim(s.store_code, ' '))) AS store_code, r.region_code, r.region_key,
       max(try_cast(s.weight AS DECIMAL(6, 4))) FILTER (regexp_full_match(trim(s.weight, ' '), '[0-9]+(\.[0-9]+)?'))
           AS weight,
       count(*) AS source_rows
FROM stg_store_region s JOIN service_region r ON r.region_code = strip_accents(upper(trim(s.region_code, ' ')))
WHERE trim(s.store_code, ' ') <> '' AND trim(s.region_code, ' ') <> ''
GROUP BY 1, 2, 3
