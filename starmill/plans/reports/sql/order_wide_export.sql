SELECT order_no, s.store_code, s.store_name, s.city, s.store_size, s.tier, c.category, c.category_group,
       placed.year_month AS order_month, placed.weekday_name AS order_weekday,
       arrived.year_month AS delivery_month, arrived.weekday_name AS delivery_weekday,
       channel, discounted, item_count, net_value, days_total
FROM keyed_fact
JOIN dim_store_load s USING (store_key)
JOIN dim_category_load c USING (category_key)
LEFT JOIN calendar placed ON placed.date_key = order_date_key
LEFT JOIN calendar arrived ON arrived.date_key = delivery_date_key
