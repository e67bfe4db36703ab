-- All revenue in cents; null where it cannot serve as a divisor.
SELECT nullif((100 * sum(net_value))::HUGEINT, 0) AS cents FROM clean_order
