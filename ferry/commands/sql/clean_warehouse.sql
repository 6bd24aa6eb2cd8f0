-- Data files that can go: replaced at least twice since, or recorded by no batch.
WITH l AS (SELECT DISTINCT target, job_id, seq, stage_id, stage_ts, state, rows FROM job_ledger),
steps AS (SELECT *, rows - coalesce(lag(rows) OVER (PARTITION BY target, job_id ORDER BY seq), 0) AS added FROM l),
jobs AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY target, job_id ORDER BY seq DESC) = 1),
stages AS (SELECT target, stage_id, max(stage_ts) AS created, bool_or(state = 'completed' OR rows > 0) AS wrote
           FROM jobs GROUP BY ALL),
aged AS (SELECT *, coalesce(count(*) FILTER (WHERE wrote) OVER (PARTITION BY target ORDER BY created DESC, stage_id DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later FROM stages),
f AS (SELECT f.*, CASE
        WHEN later >= 2 AND lower(f.target) IN (SELECT lower(target) FROM transfer_config WHERE trunc) THEN 'replaced'
        WHEN NOT EXISTS (SELECT 1 FROM steps s WHERE s.target = f.target AND s.job_id = f.job_id AND s.seq = f.seq AND added > 0)
        THEN 'orphan' END AS reason, state
      FROM load_files f LEFT JOIN jobs j ON j.target = f.target AND j.job_id = f.job_id
      LEFT JOIN aged a ON a.target = f.target AND a.stage_id = j.stage_id)
SELECT file_id, target, reason, size_bytes FROM f
WHERE reason IS NOT NULL AND coalesce(state NOT IN ('pending', 'running'), true)
