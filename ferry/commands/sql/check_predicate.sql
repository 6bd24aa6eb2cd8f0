-- Movements whose limit breaks the target's CHECK (NULL passes).
SELECT movement_id, extracted_at, "limit" FROM src_movements WHERE NOT coalesce("limit" >= 0, true)
