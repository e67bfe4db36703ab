SELECT coalesce(h.tier, 'NAO INFORMADO') AS tier_then, strip_accents(upper(s.tier)) AS tier_now,
       count(*) AS order_count, sum(net_value)::DECIMAL(25, 2) AS revenue,
       ((100000 * (100 * revenue)::HUGEINT // (SELECT cents FROM total_cents))::BIGINT * 0.001)::DECIMAL(20, 2)
           AS share_pct
FROM fact f
JOIN dim_store_load s USING (store_key)
LEFT JOIN dim_store_history h ON h.store_code = f.known_code AND h.valid_from <= f.ordered_at
                             AND f.ordered_at < coalesce(h.valid_to, TIMESTAMP 'infinity')
GROUP BY 1, 2
