WITH priced AS (
    SELECT order_no, category, value_raw,
           ((10 * (100 * net_value)::BIGINT // item_count) * 0.001)::DECIMAL(15, 2) AS unit_price
    FROM clean_order WHERE net_value > 0 AND item_count > 0
), usual AS (
    SELECT category, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_unit_price
    FROM priced GROUP BY 1
)
SELECT priced.*, median_unit_price, CASE WHEN unit_price > median_unit_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN usual USING (category)
WHERE unit_price > 10 * median_unit_price OR 10 * unit_price < median_unit_price
