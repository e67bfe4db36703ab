SELECT order_no, value_raw, value_status AS status, net_value, net_value_dot_decimal FROM clean_order
