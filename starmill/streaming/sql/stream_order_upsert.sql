SELECT order_no, delta_id, extracted_at, progress, net_value, delivery_date_key, days_total FROM latest_message
