SELECT order_no, match_key, store_code, matched_by FROM fact
