-- Jobs whose latest ledger row is failed.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC)
SELECT job_id, stage_id, target, part, rows, lastseq, total, total IS NULL AS before_count
FROM l WHERE state = 'failed'
