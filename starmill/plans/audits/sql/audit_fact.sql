WITH measured AS (
    SELECT count(*) AS row_count, count(*) - count(DISTINCT order_no) AS repeated_orders,
           count(*) - count(store_key + category_key + order_date_key + delivery_date_key) AS null_keys,
           count(*) FILTER (store_key NOT IN (SELECT store_key FROM dim_store_load)) AS orphan_store,
           count(*) FILTER (category_key NOT IN (SELECT category_key FROM dim_category_load)) AS orphan_category,
           count(*) FILTER (order_date_key NOT IN (SELECT date_key FROM calendar)) AS orphan_order_date,
           count(*) FILTER (delivery_date_key NOT IN (SELECT date_key FROM calendar)) AS orphan_delivery_date,
           count(*) FILTER (least(days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver, days_total) < 0)
               AS negative_lags,
           count(*) FILTER (ordered_at::DATE NOT BETWEEN DATE '2023-09-01' AND DATE '2024-03-31') AS order_date_range,
           count(*) FILTER (channel = 'WhatsApp') AS whatsapp_present,
           count(*) FILTER (store_key = -1) AS unknown_store,
           count(*) FILTER (delivery_date_key = -1) AS not_delivered
    FROM keyed_fact
)
SELECT check_name, actual,
       CASE check_name WHEN 'row_count' THEN actual = (SELECT count(*) FROM stg_order)
                       WHEN 'whatsapp_present' THEN actual > 0
                       WHEN 'unknown_store' THEN NULL WHEN 'not_delivered' THEN NULL ELSE actual = 0 END AS passed,
       CASE WHEN check_name = 'order_date_range' THEN (SELECT min(ordered_at)::DATE FROM fact) END AS first_date,
       CASE WHEN check_name = 'order_date_range' THEN (SELECT max(ordered_at)::DATE FROM fact) END AS last_date
FROM measured UNPIVOT (actual FOR check_name IN (COLUMNS(*)))
