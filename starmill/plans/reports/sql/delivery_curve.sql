WITH observed AS (
    SELECT store_size, coalesce(delivered_on <= DATE '2024-04-22', false) AS arrived,
           CASE WHEN arrived THEN days_total ELSE DATE '2024-04-22' - integrated_on END::INT AS duration
    FROM fact WHERE integrated_on <= DATE '2024-04-22' AND (days_total IS NULL OR days_total >= 0)
), step AS (
    SELECT store_size, duration AS day_no,
           (SELECT count(*) FROM observed o WHERE o.store_size = d.store_size AND o.duration >= d.duration) AS at_risk,
           count(*) AS delivered
    FROM observed d WHERE arrived GROUP BY store_size, duration
)
SELECT *, 1 - product(1 - delivered / at_risk) OVER (PARTITION BY store_size ORDER BY day_no) AS delivered_share
FROM step
