-- Jobs whose ledger history breaks a rule, with the first seq where it shows.
WITH r AS (SELECT DISTINCT * FROM job_ledger),
j AS (SELECT job_id, count(DISTINCT seq) AS n, min(seq) AS lo, max(seq) AS hi,
             count(DISTINCT (stage_id, target, part, stage_ts)) AS ids FROM r GROUP BY 1),
h AS (SELECT job_id, seq, rows, lastseq,
             max(rows) OVER (PARTITION BY job_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pr,
             max(lastseq) OVER (PARTITION BY job_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM r)
SELECT job_id, 'conflict' AS problem, min(seq)::INTEGER AS first_seq
FROM (SELECT job_id, seq FROM r GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1
UNION ALL SELECT job_id, 'seq_gap', 1 FROM j WHERE lo <> 1 OR hi <> n
UNION ALL SELECT job_id, 'identity', 1 FROM j WHERE ids > 1
UNION ALL SELECT job_id, 'bad_state', min(seq)::INTEGER FROM r
  WHERE state IS NULL OR state NOT IN ('pending', 'running', 'failed', 'completed') GROUP BY 1
UNION ALL SELECT job_id, 'rows_down', min(seq)::INTEGER FROM h WHERE rows < pr GROUP BY 1
UNION ALL SELECT job_id, 'mark_down', min(seq)::INTEGER FROM h WHERE lastseq < pm GROUP BY 1
UNION ALL SELECT DISTINCT job_id, 'not_pending_first', 1 FROM r WHERE seq = 1 AND state <> 'pending'
