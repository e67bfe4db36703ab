WITH store AS (
    SELECT store_code, store_size, count(*) AS n, sum(days_to_dispatch) AS total,
           ((1000 * total // n)::BIGINT * 0.001)::DECIMAL(20, 2) AS avg_days
    FROM fact WHERE known_code IS NOT NULL AND days_to_dispatch IS NOT NULL GROUP BY 1, 2
)
SELECT store_code, store_size, n AS dispatched_orders, avg_days,
       ((1000 * (sum(total) OVER peers - total) // nullif(sum(n) OVER peers - n, 0))::BIGINT * 0.001)::DECIMAL(20, 2)
           AS peer_avg_days,
       (avg_days - peer_avg_days)::DECIMAL(20, 2) AS excess_days,
       rank() OVER (PARTITION BY store_size ORDER BY avg_days DESC) AS size_rank
FROM store
WINDOW peers AS (PARTITION BY store_size)
