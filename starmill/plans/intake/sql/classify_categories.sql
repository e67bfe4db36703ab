SELECT order_no, category_raw, category FROM clean_order
