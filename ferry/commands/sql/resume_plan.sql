-- Unfinished jobs of each target's latest stage, with where they would resume.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC),
s AS (SELECT DISTINCT ON (target) target, stage_id, stage_ts FROM l
      ORDER BY target, stage_ts DESC, stage_id DESC)
SELECT l.job_id, l.stage_id, l.target, l.part, l.state, l.lastseq AS resume_after, l.rows,
       l.total IS NULL AS needs_count
FROM l JOIN s ON l.target = s.target AND l.stage_id = s.stage_id AND l.stage_ts = s.stage_ts
WHERE l.state IN ('pending', 'running', 'failed')
