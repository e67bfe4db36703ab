SELECT s.rule_set, spelling, arg_min(label, priority) AS winning_label,
       list(label ORDER BY priority) AS matching_labels, order_count
FROM (
    SELECT 'category' AS rule_set, category_spelling AS spelling, count(*) AS order_count FROM clean_order GROUP BY 2
    UNION ALL SELECT 'channel', channel_spelling, count(*) FROM clean_order GROUP BY 2
) s
JOIN label_rule r ON r.rule_set = s.rule_set AND contains(spelling, fragment)
GROUP BY s.rule_set, spelling, order_count
HAVING count(*) > 1
