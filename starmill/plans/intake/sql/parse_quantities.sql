SELECT order_no, items_raw, items_status AS status, item_count FROM clean_order
