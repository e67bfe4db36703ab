WITH monthly AS (
    SELECT known_code, order_month, (100 * sum(net_value))::HUGEINT AS cents
    FROM fact WHERE net_value IS NOT NULL GROUP BY 1, 2
), quota AS (
    SELECT *, abs(cents) * (10000 * weight::DECIMAL(18, 4))::HUGEINT AS claim,
           (10000 * sum(weight) OVER (PARTITION BY known_code, order_month))::HUGEINT AS units
    FROM monthly JOIN service_link USING (known_code) WHERE weight > 0
), queued AS (
    SELECT *, abs(cents) - sum(claim // units) OVER (PARTITION BY known_code, order_month) AS leftover,
           row_number() OVER (PARTITION BY known_code, order_month ORDER BY claim % units DESC, region_code) AS place
    FROM quota
)
SELECT known_code AS store_code, order_month, region_code,
       ((sign(cents) * (claim // units + (place <= leftover)::INT))::BIGINT * 0.01)::DECIMAL(25, 2) AS amount
FROM queued
