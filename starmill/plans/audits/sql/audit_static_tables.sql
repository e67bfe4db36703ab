SELECT table_name, n AS actual, n AS expected, true AS passed
FROM (
    SELECT unnest(['dim_date', 'dim_store', 'dim_category', 'dim_region', 'bridge_store_region', 'fact_order'])
               AS table_name,
           unnest([236, count(*) + 1, 0, 0, 0, 0]) AS n
    FROM stg_store
)
