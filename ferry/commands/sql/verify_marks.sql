-- Movement target rows per part against the part's ledger mark.
WITH parts AS (SELECT range::INTEGER AS part FROM range(4)),
marks AS (SELECT part, max(lastseq) AS m FROM job_ledger WHERE target = 'dest_movements' GROUP BY part),
t AS (SELECT CAST(((movement_id % 4) + 4) % 4 AS INTEGER) AS part, movement_id FROM dest_movements),
p AS (SELECT parts.part, coalesce(marks.m, 0) AS mark FROM parts LEFT JOIN marks USING (part))
SELECT p.part, p.mark, count(t.movement_id) AS target_rows, max(t.movement_id) AS target_max,
       count(t.movement_id) FILTER (WHERE t.movement_id > p.mark) AS unrecorded,
       count(t.movement_id) FILTER (WHERE t.movement_id > p.mark) = 0 AS ok
FROM p LEFT JOIN t USING (part) GROUP BY p.part, p.mark
