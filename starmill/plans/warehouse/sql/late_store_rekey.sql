SELECT coalesce(s.store_code, 'N/I') AS store_code, count(*) AS order_count, sum(net_value)::DECIMAL(25, 2) AS revenue
FROM fact f
LEFT JOIN (SELECT match_key, min(store_code) AS store_code FROM dim_store_upsert WHERE store_key > 0 GROUP BY 1) s
       ON s.match_key = f.name_looked_up
WHERE f.known_code IS NULL
GROUP BY 1
