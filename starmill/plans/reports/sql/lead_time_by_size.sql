-- Here and in the other statements, integer division cuts a quotient off one digit past the wanted
-- scale, so that it is rounded exactly rather than through a double.
SELECT store_size, count(*) AS order_count,
       ((100 * sum(days_to_pick) // count(days_to_pick))::BIGINT * 0.01)::DECIMAL(12, 1) AS avg_days_to_pick,
       ((100 * sum(days_to_invoice) // count(days_to_invoice))::BIGINT * 0.01)::DECIMAL(12, 1) AS avg_days_to_invoice,
       ((100 * sum(days_to_dispatch) // count(days_to_dispatch))::BIGINT * 0.01)::DECIMAL(12, 1)
           AS avg_days_to_dispatch,
       ((100 * sum(days_to_deliver) // count(days_to_deliver))::BIGINT * 0.01)::DECIMAL(12, 1) AS avg_days_to_deliver,
       ((100 * sum(days_total) // count(days_total))::BIGINT * 0.01)::DECIMAL(12, 1) AS avg_days_total
FROM fact GROUP BY 1 ORDER BY 1
