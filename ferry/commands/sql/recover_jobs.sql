-- Where each job damaged by a crash resumes, and what must be dropped before.
WITH l AS (SELECT DISTINCT target, job_id, seq, rows, lastseq FROM job_ledger),
s AS (SELECT *, rows - coalesce(lag(rows) OVER (PARTITION BY target, job_id ORDER BY seq), 0) AS added FROM l),
b AS (SELECT target, job_id, seq, added FROM s WHERE added > 0),
f AS (SELECT target, job_id, seq, count(*) AS n, sum(row_count) AS r FROM load_files GROUP BY ALL),
w AS (SELECT target, job_id, seq, n, r, added FROM f FULL JOIN b USING (target, job_id, seq)),
d AS (SELECT target, job_id, min(seq) FILTER (added IS NOT NULL AND r IS DISTINCT FROM added) AS broken
      FROM w GROUP BY ALL HAVING count(*) FILTER (r IS DISTINCT FROM added) > 0),
p AS (SELECT d.target, d.job_id, max(l.seq) AS seq FROM d LEFT JOIN l
        ON l.target = d.target AND l.job_id = d.job_id AND (d.broken IS NULL OR l.seq < d.broken) GROUP BY ALL)
SELECT p.target, p.job_id, p.seq, any_value(l.rows) AS rows, any_value(l.lastseq) AS lastseq,
       CAST(coalesce(sum(w.n) FILTER (w.added IS NULL OR p.seq IS NULL OR w.seq > p.seq), 0) AS BIGINT) AS dropped_files,
       CAST(coalesce(sum(w.r) FILTER (w.added IS NULL OR p.seq IS NULL OR w.seq > p.seq), 0) AS BIGINT) AS dropped_rows
FROM p LEFT JOIN l USING (target, job_id, seq) LEFT JOIN w ON w.target = p.target AND w.job_id = p.job_id
GROUP BY p.target, p.job_id, p.seq
