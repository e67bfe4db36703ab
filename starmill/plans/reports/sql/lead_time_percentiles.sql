WITH lag AS (
    SELECT store_size, unnest(['pick', 'invoice', 'dispatch', 'deliver', 'total']) AS stage,
           unnest([days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver, days_total]) AS n_days
    FROM fact
), sorted AS (
    SELECT store_size, stage, count(*) AS n, list(n_days ORDER BY n_days) AS lags
    FROM lag WHERE n_days IS NOT NULL GROUP BY 1, 2
)
SELECT store_size, stage, n AS lag_count, lags[(50 * n + 99) // 100] AS p50_days,
       lags[(90 * n + 99) // 100] AS p90_days, lags[(99 * n + 99) // 100] AS p99_days, lags[n] AS max_days
FROM sorted
