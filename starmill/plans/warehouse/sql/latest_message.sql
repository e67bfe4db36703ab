SELECT *, CASE WHEN delivered_on IS NOT NULL THEN 'delivered' WHEN dispatched_on IS NOT NULL THEN 'dispatched'
               WHEN invoiced_on IS NOT NULL THEN 'invoiced' WHEN picked_on IS NOT NULL THEN 'picked'
               ELSE 'received' END AS progress
FROM resolved_order WHERE origin = 'feed'
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY extracted_at DESC, delta_id DESC) = 1
