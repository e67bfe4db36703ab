WITH named AS (
    SELECT strptime(lpad(date_key::VARCHAR, 8, '0'), '%Y%m%d') AS d
    FROM (SELECT date_key FROM calendar
          UNION SELECT unnest([order_date_key, delivery_date_key]) FROM fact_order_upsert)
    WHERE date_key <> -1
), added AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS calendar_date, year(d)::INT AS year_no,
           month(d)::INT AS month_no, day(d)::INT AS day_no, strftime(d, '%Y-%m') AS year_month,
           ['Janeiro', 'Fevereiro', 'Marco', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
            'Novembro', 'Dezembro'][month(d)] AS month_name,
           quarter(d)::INT AS quarter_no,
           ['Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado', 'Domingo'][isodow(d)] AS weekday_name,
           CASE WHEN isodow(d) > 5 THEN 'Sim' ELSE 'Nao' END AS is_weekend
    FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM named)
    EXCEPT SELECT * FROM calendar
)
SELECT c.*,
       (SELECT count(*) FROM fact_order_upsert WHERE order_date_key = c.date_key) AS orders_placed,
       (SELECT count(*) FROM fact_order_upsert WHERE delivery_date_key = c.date_key) AS orders_delivered
FROM (SELECT *, false AS is_new FROM calendar UNION ALL SELECT *, true FROM added) c
