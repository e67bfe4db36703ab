SELECT channel, discounted, count(*) AS order_count,
       (((1000 * sum(net_value))::HUGEINT // count(net_value))::BIGINT * 0.001)::DECIMAL(15, 2) AS avg_ticket
FROM clean_order GROUP BY 1, 2 ORDER BY 1, 2
