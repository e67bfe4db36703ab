WITH RECURSIVE counted AS (
    SELECT strip_accents(upper(trim(category_raw, ' '))) AS spelling, count(*) AS order_count, min(category) AS category
    FROM clean_order WHERE trim(category_raw, ' ') <> '' GROUP BY 1
), narrow AS (
    SELECT spelling, translate(spelling, (SELECT originals FROM spelling_characters),
                               (SELECT stand_ins FROM spelling_characters)) AS bytes
    FROM counted
), link AS MATERIALIZED (
    SELECT a.spelling, b.spelling AS neighbour
    FROM narrow a JOIN narrow b ON length(b.bytes) BETWEEN length(a.bytes) - 1 AND length(a.bytes) + 1
    WHERE CASE WHEN a.bytes <> b.bytes THEN levenshtein(a.bytes, b.bytes) = 1 END
), reach AS (
    SELECT spelling, spelling AS relative FROM counted
    UNION
    SELECT r.spelling, l.neighbour FROM reach r JOIN link l ON l.spelling = r.relative
)
SELECT own.spelling, own.order_count, first(other.spelling ORDER BY other.order_count DESC, other.spelling) AS leader,
       count(*) AS cluster_size, own.category AS own_category,
       first(other.category ORDER BY other.order_count DESC, other.spelling) AS leader_category
FROM reach r JOIN counted own ON own.spelling = r.spelling JOIN counted other ON other.spelling = r.relative
GROUP BY own.spelling, own.order_count, own.category
