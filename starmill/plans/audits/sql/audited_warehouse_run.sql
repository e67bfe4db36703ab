WITH failure AS (
    SELECT 1 AS stage_no, subject AS failed FROM audit_staging
    WHERE subject = 'month_first' AND actual < (SELECT count(*) FROM stg_order)
    UNION ALL SELECT 2, table_name FROM audit_static_tables WHERE NOT passed
    UNION ALL SELECT 3, check_name FROM audit_dimensions WHERE NOT passed
    UNION ALL SELECT 4, check_name FROM audit_fact WHERE NOT passed
    UNION ALL SELECT 5, 'join' FROM audit_reconciliation WHERE NOT join_passed
    UNION ALL SELECT 5, 'proration' FROM audit_reconciliation WHERE NOT proration_passed
)
SELECT stage_no, ['staging', 'static', 'dimensions', 'fact', 'questions'][stage_no] AS stage,
       coalesce(list(failed ORDER BY failed) FILTER (failed IS NOT NULL), []) AS failed_checks,
       count(failed) = 0 AS passed
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS stage_no) LEFT JOIN failure USING (stage_no)
GROUP BY stage_no
