SELECT * EXCLUDE (n), sum(n) OVER (PARTITION BY order_no)::BIGINT AS copies,
       count(*) OVER (PARTITION BY order_no) AS versions
FROM (SELECT *, count(*) AS n FROM stg_order GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_no
    ORDER BY len([t FOR t IN [picked_on, invoiced_on, dispatched_on, delivered_on] IF trim(t, ' ') <> '']) DESC,
             ordered_at DESC NULLS LAST, integrated_at DESC NULLS LAST, store_code DESC NULLS LAST,
             store_name DESC NULLS LAST, category_raw DESC NULLS LAST, discount_raw DESC NULLS LAST,
             channel_raw DESC NULLS LAST, items_raw DESC NULLS LAST, value_raw DESC NULLS LAST,
             picked_on DESC NULLS LAST, invoiced_on DESC NULLS LAST, dispatched_on DESC NULLS LAST,
             delivered_on DESC NULLS LAST
)
