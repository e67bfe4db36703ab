WITH aged AS (
    SELECT store_code, net_value,
           [DATE '2024-04-22' - d FOR d IN [integrated_on, picked_on, invoiced_on, dispatched_on, delivered_on]]
               AS ages,
           CASE WHEN ages[5] >= 0 THEN NULL WHEN ages[4] >= 0 THEN 4 WHEN ages[3] >= 0 THEN 3
                WHEN ages[2] >= 0 THEN 2 WHEN ages[1] >= 0 THEN 1 END AS step
    FROM fact
)
SELECT store_code, ['pick', 'invoice', 'dispatch', 'deliver'][step] AS stage, count(*) AS open_orders,
       sum(net_value)::DECIMAL(25, 2) AS open_value,
       ((100 * sum(ages[step]) // count(*))::BIGINT * 0.01)::DECIMAL(12, 1) AS avg_wait_days,
       max(ages[step])::INT AS max_wait_days
FROM aged WHERE step IS NOT NULL GROUP BY 1, 2
