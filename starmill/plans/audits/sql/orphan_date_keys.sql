SELECT *
FROM (
    SELECT order_no, 'order' AS date_role, order_date_key AS date_key FROM clean_order
    UNION ALL SELECT order_no, 'delivery', delivery_date_key FROM clean_order
)
WHERE date_key <> -1 AND date_key NOT BETWEEN 20230901 AND 20240422
