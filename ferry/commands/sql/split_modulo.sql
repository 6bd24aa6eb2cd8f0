-- Every movement with the non-negative remainder of its key by 4.
SELECT movement_id, extracted_at, CAST(((movement_id % 4) + 4) % 4 AS INTEGER) AS part
FROM src_movements
