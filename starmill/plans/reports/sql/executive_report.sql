WITH candidate AS (
    SELECT 1 AS question, store_size AS leader, avg_days_total::DECIMAL(25, 2) AS figure FROM lead_time_by_size
    UNION ALL SELECT 2, category, revenue FROM category_share
    UNION ALL SELECT 3, channel, revenue FROM channel_share
    UNION ALL SELECT 4, region_name, p.prorated_revenue FROM prorated_revenue p
    UNION ALL SELECT 5, store_code, items_per_1000 FROM per_capita_ranking
), winner AS (
    SELECT * FROM candidate WHERE figure IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY question ORDER BY figure DESC, leader) = 1
)
SELECT * FROM (SELECT unnest([1, 2, 3, 4, 5]) AS question) LEFT JOIN winner USING (question)
