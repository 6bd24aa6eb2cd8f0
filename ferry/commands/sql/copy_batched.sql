-- Committed batches of the pending-movement load: 2 parts, 10000 rows per batch, ties kept together.
WITH RECURSIVE q AS (
  SELECT movement_id AS k, CAST(((movement_id % 2) + 2) % 2 AS INTEGER) AS part FROM src_movements
  WHERE movement_id > 0 AND coalesce(lower(trim(status)) = 'pending', false)),
g AS (SELECT part, k, count(*) AS n FROM q GROUP BY 1, 2),
c AS (SELECT part, k, n, sum(n) OVER (PARTITION BY part ORDER BY k) AS upto FROM g),
b(part, batch, hi) AS (
  SELECT part, 1, coalesce((SELECT min(c2.k) FROM c c2 WHERE c2.part = p.part AND c2.upto >= 10000),
                           (SELECT max(c3.k) FROM c c3 WHERE c3.part = p.part))
  FROM (SELECT DISTINCT part FROM c) p
  UNION ALL
  SELECT b.part, b.batch + 1,
         coalesce((SELECT min(c2.k) FROM c c2 WHERE c2.part = b.part AND c2.k > b.hi
                     AND c2.upto - (SELECT c3.upto FROM c c3 WHERE c3.part = b.part AND c3.k = b.hi) >= 10000),
                  (SELECT max(c4.k) FROM c c4 WHERE c4.part = b.part))
  FROM b WHERE EXISTS (SELECT 1 FROM c c5 WHERE c5.part = b.part AND c5.k > b.hi))
SELECT b.part, b.batch,
       (SELECT c.upto FROM c WHERE c.part = b.part AND c.k = b.hi)
       - coalesce((SELECT c.upto FROM c JOIN b b2 ON c.part = b2.part AND c.k = b2.hi
                   WHERE b2.part = b.part AND b2.batch = b.batch - 1), 0) AS rows,
       b.hi AS lastseq
FROM b
