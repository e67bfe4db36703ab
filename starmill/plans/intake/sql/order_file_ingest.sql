WITH line AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') || ';' AS body FROM order_file_line WHERE line_no <> 1
), split AS (
    SELECT *, CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^;"]*);){14}') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END
        FOR field IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^;"]*);', 1)
    ] END AS f
    FROM line
)
SELECT line_id, file_name, line_no, CASE WHEN f IS NULL THEN 'malformed' ELSE 'loaded' END AS status,
       f[1] AS order_no, f[2] AS ordered_at, f[3] AS integrated_at, f[4] AS store_code, f[5] AS store_name,
       f[6] AS category_raw, f[7] AS discount_raw, f[8] AS channel_raw, f[9] AS items_raw, f[10] AS value_raw,
       f[11] AS picked_on, f[12] AS invoiced_on, f[13] AS dispatched_on, f[14] AS delivered_on
FROM split
