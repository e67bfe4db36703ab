SELECT order_no, store_code, region_code, region_name, weight, net_value,
       (net_value::DECIMAL(25, 2) * weight)::DECIMAL(22, 6) AS allocated_value
FROM fact JOIN service_link USING (known_code) JOIN service_region USING (region_code)
