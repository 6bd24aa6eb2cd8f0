-- Movements whose key was already at or below their part's mark when they arrived.
WITH s AS (SELECT movement_id, extracted_at, CAST(((movement_id % 4) + 4) % 4 AS INTEGER) AS part
           FROM src_movements WHERE movement_id IS NOT NULL),
m AS (SELECT s.*, (SELECT max(l.lastseq) FROM job_ledger l
                   WHERE l.target = 'dest_movements' AND l.part = s.part AND l.recorded_at <= s.extracted_at)
                  AS mark_at_arrival FROM s)
SELECT movement_id, extracted_at, part, mark_at_arrival FROM m WHERE movement_id <= mark_at_arrival
