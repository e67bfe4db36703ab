SELECT gap, order_count, ((10000 * order_count // nullif(n, 0)) * 0.01)::DECIMAL(12, 1) AS share_pct
FROM (
    SELECT count(*) AS n, unnest(['no_store', 'not_delivered', 'no_items', 'no_value']) AS gap,
           n - unnest([count(known_code), count(delivered_on), count(item_count), count(net_value)]) AS order_count
    FROM fact
)
