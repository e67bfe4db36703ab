SELECT order_date_key, channel, discounted, count(*) AS order_count, sum(net_value)::DECIMAL(25, 2) AS revenue,
       (((1000 * revenue)::HUGEINT // count(net_value))::BIGINT * 0.001)::DECIMAL(15, 2) AS avg_ticket
FROM clean_order GROUP BY 1, 2, 3
