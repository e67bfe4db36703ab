SELECT column_name, value AS damaged_value,
       try(decode(unhex(array_to_string([printf('%02x', unicode(c)) FOR c IN string_split(value, '')], ''))))
           AS repaired_value,
       row_count
FROM (
    SELECT column_name, value, count(*) AS row_count FROM order_value
    WHERE column_name IN ('store_name', 'category_raw', 'discount_raw', 'channel_raw')
      AND regexp_full_match(value, '[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*')
    GROUP BY 1, 2
)
WHERE repaired_value IS NOT NULL
