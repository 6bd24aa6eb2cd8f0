-- Keys that would break the movement target's primary key.
WITH c AS (SELECT movement_id, count(*) AS n FROM src_movements GROUP BY movement_id)
SELECT movement_id, 'null' AS reason, n AS occurrences FROM c WHERE movement_id IS NULL
UNION ALL
SELECT movement_id, 'repeated', n FROM c WHERE movement_id IS NOT NULL AND n > 1
UNION ALL
SELECT movement_id, 'existing', n FROM c
WHERE movement_id IN (SELECT movement_id FROM dest_movements)
