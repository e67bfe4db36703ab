SELECT s.store_code, match_key, n.store_code AS shadowed_by
FROM registered_store s JOIN registered_name n USING (match_key)
WHERE s.store_code <> n.store_code
