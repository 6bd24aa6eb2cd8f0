-- Movements above the ledger mark of their part; parts without a mark keep all rows.
WITH marks AS (SELECT part, max(lastseq) AS m FROM job_ledger WHERE target = 'dest_movements' GROUP BY part),
s AS (SELECT movement_id, CAST(((movement_id % 4) + 4) % 4 AS INTEGER) AS part, extracted_at
      FROM src_movements WHERE movement_id IS NOT NULL)
SELECT s.movement_id, s.part, s.extracted_at FROM s LEFT JOIN marks USING (part)
WHERE marks.m IS NULL OR s.movement_id > marks.m
