SELECT * FROM read_order WHERE origin = 'extract'
