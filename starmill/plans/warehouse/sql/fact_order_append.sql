SELECT order_date_key, count(*) FILTER (origin = 'extract') AS rows_before,
       count(*) FILTER (origin = 'file') AS rows_appended, sum(net_value)::DECIMAL(25, 2) AS revenue
FROM (SELECT * FROM fact UNION ALL SELECT * FROM appended_order)
GROUP BY 1
