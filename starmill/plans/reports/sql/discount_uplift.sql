WITH side AS (
    SELECT channel, discounted, (100 * sum(net_value))::HUGEINT AS cents, count(net_value) AS n,
           ((10 * cents // n)::BIGINT * 0.001)::DECIMAL(15, 2) AS ticket
    FROM clean_order GROUP BY 1, 2
)
SELECT c.channel, plain.ticket AS avg_without_discount, reduced.ticket AS avg_with_discount,
       ((1000 * reduced.cents * plain.n // nullif(plain.cents * reduced.n, 0))::BIGINT * 0.001)::DECIMAL(20, 2)
           AS uplift,
       share_pct
FROM channel_share c
LEFT JOIN side plain ON plain.channel = c.channel AND plain.discounted = 'Nao'
LEFT JOIN side reduced ON reduced.channel = c.channel AND reduced.discounted = 'Sim'
