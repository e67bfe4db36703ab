SELECT * FROM resolved_order WHERE origin = 'extract'
