SELECT *, (revenue * (1 - weight_sum))::DECIMAL(32, 6) AS unallocated
FROM (
    SELECT store_code, coalesce(sum(net_value), 0)::DECIMAL(25, 2) AS revenue,
           (SELECT coalesce(sum(weight), 0) FROM service_link l WHERE l.known_code = f.store_code)::DECIMAL(16, 4)
               AS weight_sum
    FROM fact f WHERE known_code IS NOT NULL GROUP BY f.store_code
)
WHERE weight_sum <> 1
