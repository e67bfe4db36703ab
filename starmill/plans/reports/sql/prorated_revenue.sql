SELECT min(r.region_name) AS region_name, households, sum(allocated_value)::DECIMAL(25, 2) AS prorated_revenue
FROM order_region_allocation JOIN service_region r USING (region_code)
GROUP BY strip_accents(upper(r.region_name)), households
ORDER BY 3 DESC NULLS LAST, 1, 2 NULLS FIRST
