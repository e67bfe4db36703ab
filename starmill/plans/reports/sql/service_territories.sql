WITH RECURSIVE neighbour AS MATERIALIZED (
    SELECT DISTINCT a.region_code, b.region_code AS other
    FROM bridge_store_region_load a JOIN bridge_store_region_load b USING (store_code)
), reach AS (
    SELECT * FROM neighbour
    UNION
    SELECT r.region_code, n.other FROM reach r JOIN neighbour n ON n.region_code = r.other
), placed AS (
    SELECT region_code, min(other) AS territory FROM reach GROUP BY 1
), member AS (
    SELECT 'region' AS member_type, region_code AS code, territory FROM placed
    UNION
    SELECT 'store', store_code, territory FROM bridge_store_region_load JOIN placed USING (region_code)
)
SELECT *, count(*) FILTER (member_type = 'store') OVER (PARTITION BY territory) AS store_count,
       count(*) FILTER (member_type = 'region') OVER (PARTITION BY territory) AS region_count
FROM member
