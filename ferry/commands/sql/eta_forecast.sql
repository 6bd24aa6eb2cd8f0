-- Remaining time of unfinished jobs in each target's latest stage from the duration model.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC),
t AS (SELECT target, CAST(rows AS DOUBLE) AS x, elapsed_us / 1e6 AS y FROM l
      WHERE state = 'completed' AND elapsed_us IS NOT NULL),
g AS (SELECT target, CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS spr FROM t GROUP BY 1),
s AS (SELECT DISTINCT ON (target) target, stage_id, stage_ts FROM l ORDER BY target, stage_ts DESC, stage_id DESC),
o AS (SELECT l.* FROM l JOIN s ON l.target = s.target AND l.stage_id = s.stage_id AND l.stage_ts = s.stage_ts
      WHERE l.state IN ('pending', 'running') AND l.total IS NOT NULL)
SELECT o.job_id, o.target, o.part, greatest(o.total - o.rows, 0) AS remaining_rows,
       CASE WHEN g.spr IS NOT NULL THEN greatest(g.spr * greatest(o.total - o.rows, 0), 0.0) END AS predicted_s
FROM o LEFT JOIN g USING (target)
