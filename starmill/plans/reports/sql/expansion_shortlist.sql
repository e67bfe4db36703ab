WITH strongest AS (
    SELECT region_code, store_code, items_per_1000, avg_days_total
    FROM service_link JOIN per_capita_ranking ON store_code = known_code
    WHERE items_per_1000 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY items_per_1000 DESC, store_code) = 1
), earned AS (
    SELECT region_code, (1000000 * coalesce(sum(allocated_value), 0))::HUGEINT AS millionths
    FROM order_region_allocation GROUP BY 1
)
SELECT region_code, ((millionths // households // 1000)::BIGINT * 0.001)::DECIMAL(25, 2) AS revenue_per_household,
       rank() OVER (ORDER BY revenue_per_household DESC) AS region_rank, store_code, items_per_1000, avg_days_total,
       avg_days_total > (SELECT round((100 * sum(days_total) // count(days_total))::BIGINT * 0.01, 1) FROM fact)
           AS slow_delivery
FROM service_region JOIN strongest USING (region_code) JOIN earned USING (region_code)
WHERE households > 0
