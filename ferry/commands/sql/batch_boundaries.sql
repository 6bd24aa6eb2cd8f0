-- Batches of 50000 qualifying movements per part in key order, ties kept together, from each part's mark.
WITH RECURSIVE marks AS (
  SELECT part, max(lastseq) AS m FROM job_ledger WHERE target = 'dest_movements' GROUP BY part),
q AS (SELECT s.movement_id AS k, CAST(((s.movement_id % 4) + 4) % 4 AS INTEGER) AS part FROM src_movements s
      WHERE s.movement_id IS NOT NULL AND coalesce(lower(trim(s.status)) <> 'void', false)),
qa AS (SELECT q.* FROM q LEFT JOIN marks USING (part) WHERE q.k > coalesce(marks.m, 0)),
g AS (SELECT part, k, count(*) AS n FROM qa GROUP BY 1, 2),
c AS (SELECT part, k, n, sum(n) OVER (PARTITION BY part ORDER BY k) - n AS before FROM g),
b(part, batch, last_before, last_key) AS (
  SELECT part, 1, -1, (SELECT min(c2.k) FROM c c2 WHERE c2.part = p.part AND c2.before + c2.n >= 50000)
  FROM (SELECT DISTINCT part FROM c) p
  UNION ALL
  SELECT b.part, b.batch + 1, b.last_key,
         (SELECT min(c2.k) FROM c c2 WHERE c2.part = b.part AND c2.k > b.last_key
            AND c2.before + c2.n - (SELECT c3.before + c3.n FROM c c3 WHERE c3.part = b.part AND c3.k = b.last_key) >= 50000)
  FROM b WHERE b.last_key IS NOT NULL AND EXISTS (SELECT 1 FROM c c4 WHERE c4.part = b.part AND c4.k > b.last_key)),
ends AS (SELECT part, batch, coalesce(last_key, (SELECT max(k) FROM c WHERE c.part = b.part)) AS hi,
                last_before FROM b)
SELECT e.part, e.batch, min(c.k) AS first_key, max(c.k) AS last_key, sum(c.n)::BIGINT AS rows
FROM ends e JOIN c ON c.part = e.part AND c.k <= e.hi
 AND c.k > coalesce((SELECT e2.hi FROM ends e2 WHERE e2.part = e.part AND e2.batch = e.batch - 1), -9223372036854775807)
GROUP BY e.part, e.batch
