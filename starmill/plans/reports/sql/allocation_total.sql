-- The unrounded sums behind both proofs.
SELECT (SELECT coalesce(sum(allocated_value), 0) FROM order_region_allocation) AS allocated,
       coalesce(sum(net_value) FILTER (known_code IS NULL), 0)::DECIMAL(25, 2) AS storeless,
       coalesce(sum(net_value), 0)::DECIMAL(25, 2) AS total
FROM fact
