SELECT * EXCLUDE (store_key, category_key) FROM keyed_fact
