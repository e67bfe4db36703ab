SELECT store_size, ['pick', 'invoice', 'dispatch', 'deliver'][list_position(means, list_max(means))] AS stage,
       list_max(means) AS avg_days
FROM (
    SELECT store_size, [avg_days_to_pick, avg_days_to_invoice, avg_days_to_dispatch, avg_days_to_deliver] AS means
    FROM lead_time_by_size
)
WHERE avg_days IS NOT NULL
