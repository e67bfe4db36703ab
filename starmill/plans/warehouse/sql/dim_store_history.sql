WITH observation AS (
    SELECT store_code, extracted_at, strip_accents(upper(tier)) AS tier, store_size
    FROM read_store WHERE origin = 'extract'
    QUALIFY extract_id = max(extract_id) OVER (PARTITION BY store_code, extracted_at)
), opening AS (
    SELECT * FROM observation
    WINDOW timeline AS (PARTITION BY store_code ORDER BY extracted_at)
    QUALIFY coalesce(tier <> lag(tier) OVER timeline OR store_size <> lag(store_size) OVER timeline, true)
)
SELECT store_code, (row_number() OVER timeline)::INT AS version_no, tier, store_size, extracted_at AS valid_from,
       lead(extracted_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM opening
WINDOW timeline AS (PARTITION BY store_code ORDER BY extracted_at)
