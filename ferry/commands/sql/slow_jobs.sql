-- Completed jobs under half their target's median rate.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC),
r AS (SELECT job_id, target, rows / (elapsed_us / 1e6) AS rate FROM l WHERE state = 'completed' AND elapsed_us > 0),
m AS (SELECT target, median(rate) AS median_rate FROM r GROUP BY 1)
SELECT r.job_id, r.target, r.rate, m.median_rate FROM r JOIN m USING (target) WHERE r.rate < m.median_rate / 2
