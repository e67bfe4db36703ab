SELECT s.store_code, store_name, population, sum(item_count)::BIGINT AS items_sold,
       ((1000000 * sum(item_count) // nullif(population, 0))::BIGINT * 0.001)::DECIMAL(20, 2) AS items_per_1000,
       ((100 * sum(days_total) // count(days_total))::BIGINT * 0.01)::DECIMAL(12, 1) AS avg_days_total
FROM fact JOIN registered_store s USING (store_key)
GROUP BY 1, 2, 3 ORDER BY items_per_1000 DESC NULLS LAST, 1
