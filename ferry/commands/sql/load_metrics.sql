-- Rows and largest key per part of the void-movement load.
WITH q AS (SELECT movement_id, CAST(((movement_id % 2) + 2) % 2 AS INTEGER) AS part FROM src_movements
           WHERE coalesce(lower(trim(status)) = 'void' OR amount < 0, false) AND movement_id > 0),
parts AS (SELECT range::INTEGER AS part FROM range(2))
SELECT parts.part, count(q.movement_id) AS rows, max(q.movement_id) AS lastseq
FROM parts LEFT JOIN q USING (part) GROUP BY parts.part
