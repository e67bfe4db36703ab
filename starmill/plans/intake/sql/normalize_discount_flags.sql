SELECT order_no, discount_raw, discounted FROM clean_order
