WITH figures AS (
    SELECT column_name, count(*) - count(value) AS null_values,
           count(*) FILTER (coalesce(trim(value, ' '), '') = '') AS blank_values,
           count(*) FILTER (trim(value, ' ') = '-') AS dash_values,
           count(DISTINCT value) AS exact_spellings,
           count(DISTINCT strip_accents(upper(value))) AS folded_spellings,
           max(length(value))::INT AS max_length
    FROM order_value GROUP BY 1
), commonest AS (
    SELECT column_name, value, count(*) AS n FROM order_value WHERE trim(value, ' ') <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1
)
SELECT column_name, coalesce(null_values, 0) AS null_values, coalesce(blank_values, 0) AS blank_values,
       coalesce(dash_values, 0) AS dash_values, coalesce(exact_spellings, 0) AS exact_spellings,
       coalesce(folded_spellings, 0) AS folded_spellings, max_length, value AS top_value, coalesce(n, 0) AS top_count
FROM (DESCRIBE stg_order) LEFT JOIN figures USING (column_name) LEFT JOIN commonest USING (column_name)
