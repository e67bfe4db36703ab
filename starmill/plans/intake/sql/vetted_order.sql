-- Staged orders with all that is wrong with them.
SELECT *, [reason FOR reason IN [
    CASE WHEN ordered_at IS NULL OR integrated_at IS NULL THEN 'bad_time' END,
    CASE WHEN ordered_at::DATE NOT BETWEEN DATE '2023-09-01' AND DATE '2024-03-31' THEN 'outside_window' END,
    CASE WHEN known_code IS NULL THEN 'unknown_store' END,
    CASE WHEN category = 'Nao Informado' THEN 'unmapped_category' END,
    CASE WHEN items_status = 'unreadable' THEN 'bad_items' END,
    CASE WHEN value_status = 'unreadable' THEN 'bad_value' END,
    CASE WHEN unreadable_milestones > 0 THEN 'bad_milestone' END,
    CASE WHEN least(days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver, days_total) < 0
         THEN 'negative_lag' END
] IF reason IS NOT NULL] AS reasons
FROM fact
