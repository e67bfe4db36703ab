SELECT (row_number() OVER (ORDER BY items_per_1000 DESC, store_code))::INT AS place, store_code, r.store_name, city,
       r.population, items_per_1000, avg_days_total
FROM per_capita_ranking r JOIN registered_store USING (store_code)
WHERE items_per_1000 IS NOT NULL
QUALIFY place <= 5
ORDER BY place
