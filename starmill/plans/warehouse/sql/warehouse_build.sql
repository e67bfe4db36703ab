SELECT 'dim_date' AS table_name, count(*) AS row_count, count(*) FILTER (date_key = -1) AS unknown_rows,
       NULL::DECIMAL(29, 4) AS control_total
FROM calendar
UNION ALL SELECT 'dim_store', count(*), count(*) FILTER (store_key = -1), NULL FROM dim_store_load
UNION ALL SELECT 'dim_category', count(*), count(*) FILTER (category_key = -1), NULL FROM dim_category_load
UNION ALL SELECT 'dim_region', count(*), count(*) FILTER (region_key = -1), NULL FROM dim_region_load
UNION ALL SELECT 'bridge_store_region', count(*), 0, coalesce(sum(weight), 0)::DECIMAL(29, 4)
FROM bridge_store_region_load
UNION ALL SELECT 'fact_order', count(*), count(*) FILTER (store_key = -1), coalesce(sum(net_value), 0)::DECIMAL(29, 4)
FROM fact
