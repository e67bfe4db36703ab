SELECT row_number() OVER (ORDER BY store_code) AS store_key, * EXCLUDE (origin, extract_id, extracted_at)
FROM read_store WHERE origin = 'registry'
