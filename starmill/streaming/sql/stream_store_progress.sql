SELECT store_code, progress, count(*) AS order_count, coalesce(sum(net_value), 0)::DECIMAL(25, 2) AS order_value
FROM latest_message GROUP BY 1, 2
