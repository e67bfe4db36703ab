SELECT min(category_raw) AS category_raw, count(*) AS order_count, sum(net_value)::DECIMAL(25, 2) AS revenue
FROM clean_order
WHERE category = 'Nao Informado' AND category_raw IS NOT NULL
GROUP BY category_spelling
