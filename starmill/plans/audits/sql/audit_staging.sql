SELECT 'row_count' AS metric, 'stg_order' AS subject, count(*) AS actual FROM stg_order
UNION ALL SELECT 'row_count', 'stg_store', count(*) FROM stg_store
UNION ALL SELECT 'row_count', 'stg_store_region', count(*) FROM stg_store_region
UNION ALL
SELECT 'distinct_spellings', subject,
       (SELECT count(DISTINCT strip_accents(upper(value))) FROM order_value WHERE column_name = subject)
FROM (SELECT unnest(['category_raw', 'store_name', 'discount_raw', 'channel_raw']) AS subject)
UNION ALL
SELECT 'blank_values', subject,
       (SELECT count(*) FROM order_value WHERE column_name = subject AND coalesce(trim(value, ' '), '') = '')
FROM (
    SELECT unnest(['store_code', 'store_name', 'picked_on', 'invoiced_on', 'dispatched_on', 'delivered_on']) AS subject
)
UNION ALL SELECT 'mask_hits', 'month_first', count(ordered_at) FROM clean_order
UNION ALL
SELECT 'mask_hits', 'day_first', count(try_strptime(upper(trim(ordered_at, ' ')), '%d/%m/%Y %I:%M %p'))
FROM stg_order
WHERE regexp_full_match(trim(ordered_at, ' '), '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]')
  AND NOT contains(ordered_at, '/0000')
