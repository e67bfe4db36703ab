-- The first line of each exported order that the extract lacks.
SELECT * FROM resolved_order
WHERE origin = 'file' AND trim(order_no, ' ') <> '' AND order_no NOT IN (SELECT order_no FROM stg_order)
QUALIFY line_id = min(line_id) OVER (PARTITION BY order_no)
