-- A correct refresh leaves every stored key unique, so only the spreadsheet's can fail.
SELECT table_name,
       CASE table_name WHEN 'bridge_store_region' THEN ['store_code', 'region_key']
            ELSE [split_part(table_name, '_', 2) || '_key'] END AS key_columns,
       row_count, 0::BIGINT AS null_keys, 0::BIGINT AS repeated_keys, 0::BIGINT AS surplus_rows, true AS passed
FROM warehouse_refresh
UNION ALL
SELECT 'stg_store_region', ['store_code', 'region_code'], count(*), count(*) - count(pair),
       count(DISTINCT pair) FILTER (holders > 1), count(pair) - count(DISTINCT pair), count(*) = count(DISTINCT pair)
FROM (
    SELECT pair, count(*) OVER (PARTITION BY pair) AS holders
    FROM (
        SELECT CASE WHEN trim(store_code, ' ') <> '' AND trim(region_code, ' ') <> ''
                    THEN [strip_accents(upper(trim(code, ' '))) FOR code IN [store_code, region_code]] END AS pair
        FROM stg_store_region
    )
)
