WITH unresolved AS (
    SELECT match_key, count(*) AS order_count FROM fact WHERE matched_by = 'none' AND match_key IS NOT NULL GROUP BY 1
), narrow AS (
    SELECT match_key, translate(match_key, (SELECT originals FROM spelling_characters),
                                (SELECT stand_ins FROM spelling_characters)) AS bytes
    FROM (SELECT match_key FROM unresolved UNION SELECT match_key FROM registered_store)
), nearest AS (
    SELECT u.match_key, s.store_code, levenshtein(u.bytes, s.bytes) AS distance
    FROM (SELECT * FROM unresolved JOIN narrow USING (match_key)) u
    JOIN (SELECT * FROM registered_store JOIN narrow USING (match_key)) s
      ON length(s.bytes) BETWEEN length(u.bytes) - 2 AND length(u.bytes) + 2
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY u.match_key)
)
SELECT match_key, order_count, min(store_code) AS store_code, min(distance)::INT AS edit_distance,
       count(store_code) AS tied_stores
FROM unresolved LEFT JOIN nearest USING (match_key)
GROUP BY 1, 2
