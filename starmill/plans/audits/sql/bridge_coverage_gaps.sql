WITH registered AS (
    SELECT strip_accents(upper(trim(store_code, ' '))) AS code FROM stg_store WHERE trim(store_code, ' ') <> ''
)
SELECT 'store_without_region' AS problem, *
FROM (SELECT code FROM registered EXCEPT SELECT store_code FROM bridge_store_region_load)
UNION ALL
SELECT 'region_without_store', *
FROM (SELECT region_code FROM service_region EXCEPT SELECT region_code FROM bridge_store_region_load)
UNION ALL
SELECT 'store_not_registered', *
FROM (SELECT store_code FROM bridge_store_region_load EXCEPT SELECT code FROM registered)
