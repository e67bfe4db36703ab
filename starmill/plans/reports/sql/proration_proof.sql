SELECT allocated::DECIMAL(25, 2) AS allocated_revenue, storeless AS unknown_store_revenue, total AS total_revenue
FROM allocation_total
