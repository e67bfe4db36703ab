SELECT order_no, picked_on, invoiced_on, dispatched_on, delivered_on,
       days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver, days_total, delivery_date_key
FROM clean_order
