SELECT order_no, row_number() OVER (ORDER BY order_no) AS order_key, count(*) AS staged_rows
FROM stg_order GROUP BY order_no
