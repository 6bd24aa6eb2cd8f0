-- Movements still to copy per part: condition, part and the part's ledger mark.
WITH parts AS (SELECT range::INTEGER AS part FROM range(4)),
marks AS (SELECT part, max(lastseq) AS m FROM job_ledger WHERE target = 'dest_movements' GROUP BY part),
p AS (SELECT parts.part, coalesce(marks.m, 0) AS mark FROM parts LEFT JOIN marks USING (part))
SELECT p.part, p.mark,
       (SELECT count(*) FROM src_movements s
        WHERE ((s.movement_id % 4) + 4) % 4 = p.part AND s.movement_id > p.mark
          AND coalesce(lower(trim(s.status)) <> 'void', false)) AS pending
FROM p
