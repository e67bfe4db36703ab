WITH comparison AS (
    SELECT channel, category, item_count, avg(net_value) AS usual_value
    FROM clean_order WHERE discounted = 'Nao' AND net_value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT channel, count(DISTINCT (category, item_count)) AS strata, count(*) AS discounted_orders,
       avg(net_value)::DOUBLE AS avg_with_discount, avg(usual_value)::DOUBLE AS avg_comparable,
       avg_with_discount / nullif(avg_comparable, 0) AS adjusted_uplift
FROM clean_order JOIN comparison USING (channel, category, item_count)
WHERE discounted = 'Sim' AND net_value IS NOT NULL
GROUP BY 1
