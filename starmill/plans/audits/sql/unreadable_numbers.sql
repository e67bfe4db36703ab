SELECT *
FROM (
    SELECT 'stg_store' AS table_name, unnest(['population', 'sales_area']) AS column_name, store_code,
           unnest([population, sales_area]) AS raw_value
    FROM stg_store
    UNION ALL
    SELECT 'stg_store_region', unnest(['households', 'weight']), store_code, unnest([households, weight])
    FROM stg_store_region
)
WHERE trim(raw_value, ' ') NOT IN ('', '-')
  AND NOT CASE WHEN column_name = 'weight'
               THEN regexp_full_match(trim(raw_value, ' '), '[0-9]+(\.[0-9]+)?')
                    AND try_cast(raw_value AS DECIMAL(6, 4)) IS NOT NULL
               ELSE regexp_full_match(replace(trim(raw_value, ' '), '.', ''), '[0-9]{1,9}') END
