WITH typed AS (
    SELECT strip_accents(upper(trim(typed_code, ' '))) AS typed_code, known_code, store_code
    FROM fact WHERE trim(typed_code, ' ') <> ''
)
SELECT typed_code, store_code AS resolved_code,
       CASE WHEN typed_code NOT IN (SELECT strip_accents(upper(trim(store_code, ' '))) FROM stg_store)
            THEN 'unregistered' WHEN known_code IS NULL THEN 'recoverable' ELSE 'conflict' END AS verdict,
       count(*) AS order_count
FROM typed
WHERE known_code IS NULL OR typed_code <> strip_accents(upper(trim(known_code, ' ')))
GROUP BY 1, 2, 3
