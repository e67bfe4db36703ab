SELECT c.*,
       (SELECT count(*) FROM clean_order WHERE order_date_key = c.date_key) AS orders_placed,
       (SELECT count(*) FROM clean_order WHERE delivery_date_key = c.date_key) AS orders_delivered
FROM calendar c
