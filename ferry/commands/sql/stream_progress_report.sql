-- The progress report the ledger stream converges to: per stage and target, as over the whole ledger.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC),
j AS (SELECT *, CASE WHEN elapsed_us > 0
                     THEN round(CAST(rows AS DECIMAL(20,0)) * 1000000 / CAST(elapsed_us AS DECIMAL(20,0)), 2)
                END AS job_rate,
             CASE state WHEN 'running' THEN 0 WHEN 'failed' THEN 1 WHEN 'pending' THEN 2 ELSE 3 END AS rk
      FROM l),
g AS (SELECT stage_id, target, min(ts) AS job_start, min(rk) AS rk, sum(rows)::BIGINT AS rows,
             sum(total)::BIGINT AS total, max(elapsed_us) AS max_us, sum(job_rate) AS rate
      FROM j GROUP BY stage_id, target),
e AS (SELECT *, CASE WHEN total IS NOT NULL AND rate > 0
                     THEN 36 * ((total * 100) // (CAST(rate * 100 AS BIGINT) * 36)) END AS eti_s FROM g)
SELECT stage_id, target, job_start,
       CASE rk WHEN 0 THEN 'running' WHEN 1 THEN 'failed' WHEN 2 THEN 'pending' ELSE 'completed' END AS state,
       rows, total, CAST(max_us AS DECIMAL(20,0)) / 1000000 AS elapsed_s, rate,
       CASE WHEN total > 0 THEN ((rows * 100) // total) / 100.0 END AS progress,
       eti_s, job_start + to_seconds(eti_s) AS eta
FROM e
