SELECT order_date_key, category, channel, count(*) AS order_count, count(net_value) AS valued_orders,
       sum(net_value)::DECIMAL(25, 2) AS revenue
FROM fact_order_upsert GROUP BY 1, 2, 3
