SELECT row_number() OVER (ORDER BY category_spelling) AS category_key, min(category_raw) AS category_raw, category,
       coalesce(label_group, 'Nao Informado') AS category_group, false AS is_unknown
FROM clean_order LEFT JOIN label_rule ON label = category
WHERE category_raw IS NOT NULL
GROUP BY category_spelling, category, label_group
UNION ALL
SELECT -1, 'Nao Informado', 'Nao Informado', 'Nao Informado', true
