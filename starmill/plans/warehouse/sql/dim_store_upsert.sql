WITH newer AS (
    SELECT * EXCLUDE (origin, extract_id, extracted_at) FROM read_store WHERE origin = 'extract'
    QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY extracted_at DESC, extract_id DESC) = 1
        AND extracted_at >= TIMESTAMP '2024-04-23'
), changed AS (
    SELECT * FROM newer EXCEPT SELECT * EXCLUDE (store_key) FROM registered_store
)
SELECT coalesce(s.store_key, (SELECT count(*) FROM stg_store)
                             + row_number() OVER (PARTITION BY s.store_key ORDER BY c.store_code)) AS store_key,
       c.*, CASE WHEN s.store_key IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM changed c LEFT JOIN registered_store s ON s.store_code = c.store_code
UNION ALL
SELECT *, 'unchanged' FROM dim_store_load WHERE store_key = -1 OR store_code NOT IN (SELECT store_code FROM changed)
