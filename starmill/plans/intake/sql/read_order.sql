-- Order rows of every origin, with each field read by its rule.
WITH raw AS (
    SELECT 'extract' AS origin, * FROM stg_order
    UNION ALL BY NAME SELECT 'feed' AS origin, * FROM stg_order_delta
    UNION ALL BY NAME SELECT 'file' AS origin, * EXCLUDE (status) FROM order_file_ingest WHERE status = 'loaded'
), prepared AS (
    SELECT *,
           [order_no, ordered_at, integrated_at, store_code, store_name, category_raw, discount_raw, channel_raw,
            items_raw, value_raw, picked_on, invoiced_on, dispatched_on, delivered_on] AS raw_fields,
           replace(replace(value_raw, 'R$', ''), ' ', '') AS bare_value,
           CASE WHEN contains(bare_value, ',') THEN replace(replace(bare_value, '.', ''), ',', '.')
                ELSE bare_value END AS point_value,
           CASE WHEN regexp_full_match(bare_value, '-?[1-9][0-9]{0,2}(\.[0-9]{3})+') THEN replace(bare_value, '.', '')
                ELSE point_value END AS plain_value,
           [CASE WHEN regexp_full_match(trim(t, ' '), '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]')
                      AND NOT contains(t, '/0000')
                 THEN try_strptime(upper(trim(t, ' ')), '%m/%d/%Y %I:%M %p') END
            FOR t IN [ordered_at, integrated_at]] AS times,
           [CASE WHEN regexp_full_match(split_part(trim(t, ' '), ' ', 1), '\d{4}-\d\d-\d\d')
                      AND NOT starts_with(trim(t, ' '), '0000')
                 THEN try_cast(split_part(trim(t, ' '), ' ', 1) AS DATE) END
            FOR t IN [picked_on, invoiced_on, dispatched_on, delivered_on]] AS dates,
           len([t FOR t IN [picked_on, invoiced_on, dispatched_on, delivered_on] IF trim(t, ' ') <> '']) AS filled,
           strip_accents(upper(category_raw)) AS category_spelling,
           strip_accents(upper(channel_raw)) AS channel_spelling,
           strip_accents(upper(trim(discount_raw, ' '))) AS flag
    FROM raw
)
SELECT origin, delta_id, extracted_at, line_id, order_no, store_code AS typed_code, store_name AS typed_name,
       category_raw, discount_raw, channel_raw, items_raw, value_raw, category_spelling, channel_spelling, raw_fields,
       nullif(strip_accents(upper(trim(regexp_replace(replace(store_name, '/SC', ''), ' +', ' ', 'g'), ' '))), '')
           AS match_key,
       times[1] AS ordered_at, times[2] AS integrated_at, times[2]::DATE AS integrated_on,
       dates[1] AS picked_on, dates[2] AS invoiced_on, dates[3] AS dispatched_on, dates[4] AS delivered_on,
       filled - list_count(dates) AS unreadable_milestones,
       coalesce(strftime(times[1], '%Y%m%d')::INT, -1) AS order_date_key,
       coalesce(strftime(dates[4], '%Y%m%d')::INT, -1) AS delivery_date_key,
       coalesce(strftime(times[1], '%Y-%m'), 'N/I') AS order_month,
       (dates[1] - integrated_on)::INT AS days_to_pick,
       (dates[2] - dates[1])::INT AS days_to_invoice,
       (dates[3] - dates[2])::INT AS days_to_dispatch,
       (dates[4] - dates[3])::INT AS days_to_deliver,
       (dates[4] - integrated_on)::INT AS days_total,
       CASE WHEN regexp_full_match(trim(items_raw, ' '), '-?[0-9]{1,9}') THEN try_cast(items_raw AS INT) END
           AS item_count,
       CASE WHEN item_count IS NOT NULL THEN 'ok'
            WHEN coalesce(trim(items_raw, ' '), '') IN ('', '-') THEN 'missing' ELSE 'unreadable' END AS items_status,
       CASE WHEN regexp_full_match(plain_value, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(plain_value AS DECIMAL(15, 2)) END AS net_value,
       CASE WHEN regexp_full_match(point_value, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(point_value AS DECIMAL(15, 2)) END AS net_value_dot_decimal,
       CASE WHEN net_value IS NOT NULL THEN 'ok'
            WHEN coalesce(bare_value, '') IN ('', '-') THEN 'missing' ELSE 'unreadable' END AS value_status,
       CASE WHEN flag IN ('S', 'SIM', '1', 'X', 'TRUE', 'V') THEN 'Sim'
            WHEN flag IN ('N', 'NAO', '0', 'FALSE', 'F') THEN 'Nao' ELSE 'Nao Informado' END AS discounted,
       coalesce((SELECT arg_min(label, priority) FROM label_rule
                 WHERE rule_set = 'category' AND contains(category_spelling, fragment)), 'Nao Informado') AS category,
       coalesce((SELECT arg_min(label, priority) FROM label_rule
                 WHERE rule_set = 'channel' AND contains(channel_spelling, fragment)), 'Nao Informado') AS channel
FROM prepared
