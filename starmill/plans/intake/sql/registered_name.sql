SELECT match_key, min(store_code) AS store_code FROM registered_store WHERE match_key IS NOT NULL GROUP BY 1
