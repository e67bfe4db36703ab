WITH RECURSIVE walk AS (
    SELECT alias_key, alias_key AS reached, 0 AS hops, [alias_key] AS seen FROM alias_target
    UNION ALL
    SELECT w.alias_key, a.target_key, w.hops + 1, list_append(w.seen, a.target_key)
    FROM walk w JOIN alias_target a ON a.alias_key = w.reached
    WHERE NOT list_contains(w.seen, a.target_key)
), ending AS (
    SELECT * FROM walk WHERE reached NOT IN (SELECT alias_key FROM alias_target WHERE alias_key <> target_key)
)
SELECT a.alias_key, e.reached AS final_key, e.hops,
       CASE WHEN e.reached IS NULL THEN 'loop' WHEN n.store_code IS NULL THEN 'dangling' ELSE 'store' END AS status,
       n.store_code
FROM alias_target a
LEFT JOIN ending e ON e.alias_key = a.alias_key
LEFT JOIN registered_name n ON n.match_key = e.reached
