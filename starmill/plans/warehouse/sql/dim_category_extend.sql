SELECT *, false AS is_new FROM dim_category_load
UNION ALL
SELECT (SELECT count(*) - 1 FROM dim_category_load) + row_number() OVER (ORDER BY category_spelling),
       min(category_raw), category, coalesce(label_group, 'Nao Informado'), false, true
FROM read_order LEFT JOIN label_rule ON label = category
WHERE category_raw IS NOT NULL AND origin <> 'file'
GROUP BY category_spelling, category, label_group
HAVING bool_and(origin = 'feed')
