-- Qualifying rows per key-modulo part of every keyed config row with an existing source.
WITH q AS (
  SELECT 'dest_accounts' AS target, 0 AS part FROM src_accounts
  UNION ALL
  SELECT 'dest_movements', CAST(((movement_id % 4) + 4) % 4 AS INTEGER) FROM src_movements
  WHERE coalesce(lower(trim(status)) <> 'void', false)
  UNION ALL
  SELECT 'dest_movements_void', CAST(((movement_id % 2) + 2) % 2 AS INTEGER) FROM src_movements
  WHERE coalesce(lower(trim(status)) = 'void' OR amount < 0, false)),
parts AS (SELECT 'dest_accounts' AS target, 0 AS part
          UNION ALL SELECT 'dest_movements', range::INTEGER FROM range(4)
          UNION ALL SELECT 'dest_movements_void', range::INTEGER FROM range(2)),
c AS (SELECT parts.target, parts.part, count(q.part) AS rows FROM parts LEFT JOIN q USING (target, part)
      GROUP BY 1, 2)
SELECT target, part, rows,
       CASE WHEN sum(rows) OVER (PARTITION BY target) > 0 THEN rows / sum(rows) OVER (PARTITION BY target) END AS share
FROM c
