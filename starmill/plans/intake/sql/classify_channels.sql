SELECT order_no, channel_raw, channel FROM clean_order
