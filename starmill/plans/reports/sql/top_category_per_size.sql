SELECT * FROM size_category_revenue QUALIFY revenue = max(revenue) OVER (PARTITION BY store_size)
