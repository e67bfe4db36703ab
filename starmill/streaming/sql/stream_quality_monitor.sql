SELECT order_date_key, count(*) AS order_count, count(*) - count(known_code) AS no_store,
       count(*) FILTER (category = 'Nao Informado') AS no_category,
       count(*) - count(item_count) AS no_items, count(*) - count(net_value) AS no_value,
       count(*) FILTER (least(days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver, days_total) < 0)
           AS negative_lags
FROM fact GROUP BY 1
