-- Latest extracted version of every movement key.
SELECT s.*, v.versions FROM (
  SELECT DISTINCT ON (movement_id) * FROM src_movements ORDER BY movement_id, extracted_at DESC) s
JOIN (SELECT movement_id, count(DISTINCT extracted_at)::INTEGER AS versions
      FROM src_movements GROUP BY movement_id) v USING (movement_id)
