SELECT store_code, sum(coalesce(weight, 0))::DECIMAL(16, 4) AS weight_sum, count(*) AS region_count,
       count(*) - count(weight) AS null_weights
FROM bridge_store_region_load GROUP BY 1 HAVING weight_sum <> 1
