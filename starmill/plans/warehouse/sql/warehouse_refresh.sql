WITH refreshed AS (
    SELECT * FROM (SELECT * FROM fact UNION ALL SELECT * FROM appended_order)
    WHERE order_no NOT IN (SELECT order_no FROM stg_order_delta)
    UNION ALL BY NAME SELECT * FROM latest_message
), days AS (
    SELECT calendar_date AS d FROM calendar UNION SELECT unnest([ordered_at::DATE, delivered_on]) FROM refreshed
), spellings AS (
    SELECT category_spelling FROM read_order WHERE origin <> 'file' UNION SELECT category_spelling FROM appended_order
), changed (table_name, row_count, unknown_rows, control_total) AS (
    SELECT 'fact_order', count(*),
           count(*) FILTER (s.match_key IS NULL AND (origin <> 'extract' OR known_code IS NULL)),
           coalesce(sum(net_value), 0)::DECIMAL(29, 4)
    FROM refreshed
    LEFT JOIN (SELECT DISTINCT match_key FROM dim_store_upsert WHERE store_key > 0) s ON s.match_key = name_looked_up
    UNION ALL SELECT 'dim_date', max(d) - min(d) + 2, 1, NULL FROM days
    UNION ALL SELECT 'dim_store', count(*), 1, NULL FROM dim_store_upsert
    UNION ALL SELECT 'dim_category', count(category_spelling) + 1, 1, NULL FROM spellings
)
SELECT table_name, b.row_count AS rows_before, coalesce(c.row_count, b.row_count) AS row_count,
       coalesce(c.unknown_rows, b.unknown_rows) AS unknown_rows,
       coalesce(c.control_total, b.control_total) AS control_total
FROM warehouse_build b LEFT JOIN changed c USING (table_name)
