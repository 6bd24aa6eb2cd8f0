-- Movements the void-movement copy selects: its condition taken whole.
SELECT * FROM src_movements
WHERE coalesce((lower(trim(status)) = 'void' OR amount < 0), false)
