SELECT *, total_revenue = category_revenue AS join_passed, residual = 0 AS proration_passed
FROM (
    SELECT total::DECIMAL(25, 0) AS total_revenue,
           (SELECT coalesce(sum(net_value), 0)::DECIMAL(25, 0)
            FROM keyed_fact JOIN dim_category_load USING (category_key)) AS category_revenue,
           allocated::DECIMAL(25, 0) AS allocated_revenue, storeless::DECIMAL(25, 0) AS unknown_store_revenue,
           (total - allocated - storeless)::DECIMAL(25, 0) AS residual
    FROM allocation_total
)
