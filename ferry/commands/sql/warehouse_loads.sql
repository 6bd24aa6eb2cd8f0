-- Loads found under the targets against the batches that the ledger recorded.
WITH l AS (SELECT DISTINCT target, job_id, seq, rows FROM job_ledger),
s AS (SELECT *, rows - coalesce(lag(rows) OVER (PARTITION BY target, job_id ORDER BY seq), 0) AS added FROM l),
b AS (SELECT target, job_id, seq, added FROM s WHERE added > 0),
f AS (SELECT target, job_id, seq, count(*) AS n, sum(row_count) AS r FROM load_files GROUP BY ALL)
SELECT coalesce(f.target, b.target) AS target, coalesce(f.job_id, b.job_id) AS job_id,
       coalesce(f.seq, b.seq) AS seq, coalesce(f.n, 0) AS files,
       CAST(coalesce(f.r, 0) AS BIGINT) AS loaded_rows, b.added AS recorded_rows,
       CASE WHEN b.added IS NULL THEN 'orphan' WHEN f.n IS NULL THEN 'missing'
            WHEN f.r = b.added THEN 'ok' ELSE 'differs' END AS status
FROM f FULL JOIN b ON f.target = b.target AND f.job_id = b.job_id AND f.seq = b.seq
