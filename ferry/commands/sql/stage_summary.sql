-- Jobs per state, rows and first start of every stage.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC)
SELECT stage_id, min(stage_ts) AS stage_ts, count(DISTINCT target) AS targets, count(*) AS jobs,
       count(*) FILTER (WHERE state = 'completed') AS completed,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state = 'running') AS running,
       count(*) FILTER (WHERE state = 'pending') AS pending,
       sum(rows)::BIGINT AS rows, min(ts) AS first_start
FROM l GROUP BY stage_id
