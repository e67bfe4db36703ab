WITH read AS (
    SELECT order_no, ordered_at AS typed_time,
           [CASE WHEN regexp_full_match(trim(t, ' '), '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]')
                      AND NOT contains(t, '/0000') THEN upper(trim(t, ' ')) END
            FOR t IN [ordered_at, integrated_at]] AS texts
    FROM stg_order
)
SELECT order_no, typed_time, try_strptime(texts[1], '%m/%d/%Y %I:%M %p') AS ordered_at,
       try_strptime(texts[1], '%d/%m/%Y %I:%M %p') AS day_first_time,
       try_strptime(texts[2], '%m/%d/%Y %I:%M %p') AS integrated_at
FROM read
WHERE integrated_at::DATE - day_first_time::DATE BETWEEN 0 AND 21
  AND day_first_time::DATE BETWEEN DATE '2023-09-01' AND DATE '2024-03-31'
  AND (integrated_at::DATE - ordered_at::DATE BETWEEN 0 AND 21
       AND ordered_at::DATE BETWEEN DATE '2023-09-01' AND DATE '2024-03-31') IS NOT TRUE
