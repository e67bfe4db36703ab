WITH entries AS (
    SELECT f.store_code, f.order_month, f.net_value, true AS was_there, m.order_no IS NULL AS is_there,
           CASE WHEN m.order_no IS NULL THEN 'kept'
                WHEN m.store_code = f.store_code AND m.order_month = f.order_month THEN 'stays' ELSE 'moves' END AS fate
    FROM fact f LEFT JOIN latest_message m ON m.order_no = f.order_no
    UNION ALL
    SELECT store_code, order_month, net_value, false, true,
           CASE WHEN order_no NOT IN (SELECT order_no FROM fact) THEN 'new'
                WHEN [order_no, store_code, order_month] IN (SELECT [order_no, store_code, order_month] FROM fact)
                THEN 'stays' ELSE 'moves' END
    FROM latest_message
)
SELECT store_code, order_month,
       coalesce(sum(net_value) FILTER (was_there), 0)::DECIMAL(25, 2) AS revenue_before,
       coalesce(sum(net_value) FILTER (fate = 'new'), 0)::DECIMAL(25, 2) AS new_revenue,
       coalesce(sum(net_value) FILTER (fate = 'moves' AND is_there), 0)::DECIMAL(25, 2) AS moved_in,
       coalesce(sum(net_value) FILTER (fate = 'moves' AND was_there), 0)::DECIMAL(25, 2) AS moved_out,
       coalesce(sum(if(is_there, net_value, -net_value)) FILTER (fate = 'stays'), 0)::DECIMAL(25, 2) AS corrected,
       coalesce(sum(net_value) FILTER (is_there), 0)::DECIMAL(25, 2) AS revenue_after
FROM entries
GROUP BY 1, 2
