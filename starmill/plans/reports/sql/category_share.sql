SELECT category, sum(net_value)::DECIMAL(25, 2) AS revenue,
       ((100000 * (100 * revenue)::HUGEINT // (SELECT cents FROM total_cents))::BIGINT * 0.001)::DECIMAL(20, 2)
           AS share_pct
FROM clean_order GROUP BY 1 ORDER BY revenue DESC NULLS LAST, 1
