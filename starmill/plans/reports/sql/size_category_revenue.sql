SELECT store_size, category, sum(net_value)::DECIMAL(25, 2) AS revenue
FROM fact GROUP BY 1, 2 ORDER BY 1, revenue DESC NULLS LAST, 2
