-- Each job's rate in rows per second, rounded half up to 2 places.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC)
SELECT job_id, target, part, state, rows,
       CAST(elapsed_us AS DECIMAL(20,0)) / 1000000 AS elapsed_s,
       CASE WHEN elapsed_us > 0
            THEN round(CAST(rows AS DECIMAL(20,0)) * 1000000 / CAST(elapsed_us AS DECIMAL(20,0)), 2) END AS rate
FROM l
