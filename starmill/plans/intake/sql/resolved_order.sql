-- Order rows of every origin with their store; known_code is null for the unknown store.
SELECT o.*, coalesce(a.target_key, o.match_key) AS name_looked_up, n.store_code AS known_code,
       coalesce(n.store_code, 'N/I') AS store_code,
       coalesce(s.store_key, -1) AS store_key,
       coalesce(s.store_size, 'Nao Informado') AS store_size,
       CASE WHEN n.store_code IS NULL THEN 'none' WHEN a.alias_key IS NULL THEN 'name' ELSE 'alias' END AS matched_by
FROM read_order o
LEFT JOIN alias_target a ON a.alias_key = o.match_key
LEFT JOIN registered_name n ON n.match_key = coalesce(a.target_key, o.match_key)
LEFT JOIN registered_store s ON s.store_code = n.store_code
