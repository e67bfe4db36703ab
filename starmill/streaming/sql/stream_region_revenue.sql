SELECT region_code, order_month, count(*) AS order_count,
       sum(net_value::DECIMAL(25, 2) * weight)::DECIMAL(25, 2) AS prorated_revenue
FROM fact JOIN service_link USING (known_code) GROUP BY 1, 2
