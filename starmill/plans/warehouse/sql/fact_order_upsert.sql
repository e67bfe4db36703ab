SELECT order_no, order_date_key, delivery_date_key, store_code, category, discounted, channel, ordered_at, item_count,
       net_value, days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver, days_total,
       CASE WHEN origin = 'extract' THEN 'kept'
            WHEN order_no IN (SELECT order_no FROM stg_order) THEN 'updated' ELSE 'inserted' END AS change_type
FROM (
    SELECT * FROM fact WHERE order_no NOT IN (SELECT order_no FROM stg_order_delta)
    UNION ALL BY NAME SELECT * FROM latest_message
)
