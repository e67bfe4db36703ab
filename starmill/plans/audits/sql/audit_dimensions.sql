SELECT *, actual = expected AS passed
FROM (
    SELECT unnest(['category_rows', 'category_labels', 'unmapped_spellings', 'rule_order', 'category_unknown_member'])
               AS check_name,
           unnest([count(*), count(DISTINCT category), count(*) FILTER (category = 'Nao Informado' AND NOT is_unknown),
                   count(*) FILTER (contains(strip_accents(upper(category_raw)), 'MEDICAMENTOSA')
                                    AND category <> 'Medicamento'),
                   count(*) FILTER (category_key = -1)]) AS actual,
           unnest([NULL, 8, 0, 0, 1]) AS expected
    FROM dim_category_load
    UNION ALL SELECT 'region_rows', count(*), NULL FROM dim_region_load
    UNION ALL SELECT 'region_unknown_member', count(*) FILTER (region_key = -1), 1 FROM dim_region_load
    UNION ALL SELECT 'bridge_rows', count(*), (SELECT count(*) FROM stg_store_region) FROM bridge_store_region_load
    UNION ALL SELECT 'regions_in_bridge', count(DISTINCT region_code), (SELECT count(*) FROM service_region)
    FROM bridge_store_region_load
    UNION ALL SELECT 'bad_weight_sums', count(*), 0 FROM bad_weight_sums
    UNION ALL SELECT 'stores_in_bridge', count(DISTINCT known_code), (SELECT count(*) FROM stg_store) FROM service_link
)
