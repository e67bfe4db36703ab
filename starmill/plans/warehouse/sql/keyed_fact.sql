-- The loaded fact without its order_key, whose numbering is left open.
SELECT store_key, coalesce(c.category_key, -1) AS category_key, order_no, order_date_key, delivery_date_key,
       store_code, f.category, discounted, channel, ordered_at, item_count, net_value,
       days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver, days_total
FROM fact f
LEFT JOIN (SELECT * FROM dim_category_load WHERE NOT is_unknown) c
       ON strip_accents(upper(c.category_raw)) = f.category_spelling
