WITH monthly AS (
    SELECT store_code, order_month, date_trunc('month', ordered_at) AS first_day,
           coalesce(sum(net_value), 0)::DECIMAL(25, 2) AS revenue
    FROM fact WHERE known_code IS NOT NULL AND ordered_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.store_code, m.order_month, m.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN
           (100000 * (100 * (m.revenue - p.revenue))::HUGEINT // (100 * p.revenue)::HUGEINT)::DECIMAL(30, 0) * 0.001
       END::DECIMAL(25, 2) AS growth_pct,
       (sum(m.revenue) OVER (PARTITION BY m.store_code ORDER BY m.first_day))::DECIMAL(25, 2) AS running_revenue,
       rank() OVER (PARTITION BY m.first_day ORDER BY m.revenue DESC) AS month_rank
FROM monthly m LEFT JOIN monthly p ON p.store_code = m.store_code AND p.first_day + INTERVAL 1 MONTH = m.first_day
