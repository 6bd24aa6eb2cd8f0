-- One row per movement and required target column that is NULL in it.
SELECT movement_id, extracted_at, 'movement_id' AS column_name FROM src_movements WHERE movement_id IS NULL
UNION ALL
SELECT movement_id, extracted_at, 'account_id' FROM src_movements WHERE account_id IS NULL
UNION ALL
SELECT movement_id, extracted_at, 'amount' FROM src_movements WHERE amount IS NULL
