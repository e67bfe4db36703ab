WITH kept AS (
    SELECT [order_no, ordered_at, integrated_at, store_code, store_name, category_raw, discount_raw, channel_raw,
            items_raw, value_raw, picked_on, invoiced_on, dispatched_on, delivered_on] AS kept_fields
    FROM order_deduplicate
)
SELECT order_month, outcome, count(*) AS row_count, coalesce(sum(net_value), 0)::DECIMAL(25, 2) AS revenue
FROM (
    SELECT order_month, net_value,
           CASE WHEN kept_fields IS NULL OR row_number() OVER (PARTITION BY raw_fields) > 1 THEN 'duplicate'
                WHEN len(reasons) > 0 THEN 'quarantined' ELSE 'loaded' END AS outcome
    FROM vetted_order LEFT JOIN kept ON kept_fields IS NOT DISTINCT FROM raw_fields
)
GROUP BY 1, 2
