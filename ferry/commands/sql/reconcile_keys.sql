-- Movement keys present on only one side of source and target.
WITH s AS (SELECT DISTINCT movement_id FROM src_movements WHERE movement_id IS NOT NULL),
d AS (SELECT DISTINCT movement_id FROM dest_movements)
SELECT movement_id, 'source_only' AS side FROM s WHERE movement_id NOT IN (SELECT movement_id FROM d)
UNION ALL
SELECT movement_id, 'target_only' FROM d WHERE movement_id NOT IN (SELECT movement_id FROM s)
