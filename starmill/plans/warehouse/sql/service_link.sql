-- The bridge rows of each registered store.
SELECT s.store_code AS known_code, b.region_code, b.weight
FROM stg_store s JOIN bridge_store_region_load b ON b.store_code = strip_accents(upper(trim(s.store_code, ' ')))
