-- One row per staged order and column.
SELECT * FROM stg_order UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
