SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS calendar_date, year(d)::INT AS year_no,
       month(d)::INT AS month_no, day(d)::INT AS day_no, strftime(d, '%Y-%m') AS year_month,
       ['Janeiro', 'Fevereiro', 'Marco', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][month(d)] AS month_name,
       quarter(d)::INT AS quarter_no,
       ['Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado', 'Domingo'][isodow(d)] AS weekday_name,
       CASE WHEN isodow(d) > 5 THEN 'Sim' ELSE 'Nao' END AS is_weekend
FROM generate_series(DATE '2023-09-01', DATE '2024-04-22', INTERVAL 1 DAY) AS span (d)
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, 'N/I', 'Nao Informado', NULL, 'Nao Informado', 'N/I'
