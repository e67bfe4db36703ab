SELECT metric, subject, actual, figure::BIGINT AS expected, actual - expected AS difference,
       CASE sign(difference) WHEN -1 THEN 'short' WHEN 1 THEN 'over' WHEN 0 THEN 'ok' ELSE 'unchecked' END AS verdict
FROM audit_staging
LEFT JOIN (VALUES
    ('row_count', 'stg_order', 4044), ('row_count', 'stg_store', 32), ('row_count', 'stg_store_region', 48),
    ('distinct_spellings', 'category_raw', 18), ('distinct_spellings', 'store_name', 50),
    ('distinct_spellings', 'discount_raw', 12), ('distinct_spellings', 'channel_raw', 8),
    ('blank_values', 'store_code', 1575), ('blank_values', 'store_name', 3),
    ('blank_values', 'picked_on', 1077), ('blank_values', 'invoiced_on', 1338),
    ('blank_values', 'dispatched_on', 1665), ('blank_values', 'delivered_on', 1953),
    ('mask_hits', 'month_first', 4044), ('mask_hits', 'day_first', 0)
) AS control (metric, subject, figure) USING (metric, subject)
