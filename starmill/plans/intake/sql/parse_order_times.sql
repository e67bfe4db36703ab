SELECT order_no, ordered_at, integrated_at, order_date_key FROM clean_order
