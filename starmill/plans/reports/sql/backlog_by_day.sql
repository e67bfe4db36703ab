WITH daily AS (
    SELECT store_size, integrated_on, picked_on, invoiced_on, dispatched_on, delivered_on,
           unnest(generate_series(DATE '2023-09-01', DATE '2024-04-22', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM fact
)
SELECT backlog_date, store_size,
       CASE WHEN delivered_on <= backlog_date THEN NULL WHEN dispatched_on <= backlog_date THEN 'deliver'
            WHEN invoiced_on <= backlog_date THEN 'dispatch' WHEN picked_on <= backlog_date THEN 'invoice'
            WHEN integrated_on <= backlog_date THEN 'pick' END AS stage,
       count(*) AS waiting_orders
FROM daily WHERE stage IS NOT NULL GROUP BY 1, 2, 3
