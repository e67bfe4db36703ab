SELECT coalesce(f.order_month, 'ALL') AS order_month, coalesce(f.store_size, 'ALL') AS store_size,
       coalesce(f.category, 'ALL') AS category, coalesce(f.channel, 'ALL') AS channel, count(*) AS order_count,
       count(DISTINCT order_no) AS distinct_orders, sum(item_count)::BIGINT AS items_sold,
       sum(net_value)::DECIMAL(25, 2) AS revenue
FROM fact f
GROUP BY CUBE (f.order_month, f.store_size, f.category, f.channel)
HAVING count(*) > 0
