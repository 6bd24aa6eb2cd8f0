-- One row per job: its latest ledger row and its number of distinct seq values.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC)
SELECT l.*, c.changes FROM l
JOIN (SELECT job_id, count(DISTINCT seq)::INTEGER AS changes FROM job_ledger GROUP BY job_id) c USING (job_id)
