-- Throughput per target and month over completed jobs.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC)
SELECT target, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS jobs, sum(rows)::BIGINT AS rows,
       sum(coalesce(elapsed_us, 0)) / 1e6 AS seconds,
       CASE WHEN sum(coalesce(elapsed_us, 0)) <> 0 THEN sum(rows) / (sum(coalesce(elapsed_us, 0)) / 1e6) END
         AS rows_per_second
FROM l WHERE state = 'completed' AND ts IS NOT NULL GROUP BY 1, 2
