-- Start mark, pending rows and next mark of every keyed append job of a new stage.
WITH marks AS (SELECT target, part, max(lastseq) AS m FROM job_ledger GROUP BY 1, 2),
a AS (SELECT 'dest_accounts' AS target, 0 AS part, account_id AS k FROM src_accounts WHERE account_id IS NOT NULL),
mv AS (SELECT 'dest_movements' AS target, CAST(((movement_id % 4) + 4) % 4 AS INTEGER) AS part, movement_id AS k
       FROM src_movements WHERE movement_id IS NOT NULL AND coalesce(lower(trim(status)) <> 'void', false)),
q AS (SELECT * FROM a UNION ALL SELECT * FROM mv),
parts AS (SELECT 'dest_accounts' AS target, 0 AS part
          UNION ALL SELECT 'dest_movements', range::INTEGER FROM range(4)),
pm AS (SELECT parts.target, parts.part, coalesce(marks.m, 0) AS start_after
       FROM parts LEFT JOIN marks USING (target, part))
SELECT pm.target, pm.part, pm.start_after, count(q.k) FILTER (WHERE q.k > pm.start_after) AS pending,
       coalesce(max(q.k) FILTER (WHERE q.k > pm.start_after), pm.start_after) AS next_mark
FROM pm LEFT JOIN q USING (target, part) GROUP BY pm.target, pm.part, pm.start_after
