SELECT category, count(*) FILTER (net_value IS DISTINCT FROM net_value_dot_decimal) AS ambiguous_orders,
       sum(net_value)::DECIMAL(25, 2) AS revenue, sum(net_value_dot_decimal)::DECIMAL(25, 2) AS revenue_dot_decimal
FROM clean_order GROUP BY 1
