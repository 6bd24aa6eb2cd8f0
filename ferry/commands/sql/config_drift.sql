-- Part count of each target's latest stage against the configured part count.
WITH latest AS (SELECT DISTINCT ON (target) target, stage_id, stage_ts FROM job_ledger
                ORDER BY target, stage_ts DESC, stage_id DESC),
used AS (SELECT l.target, l.stage_id, count(DISTINCT j.part)::INTEGER AS ledger_parts
         FROM latest l JOIN job_ledger j ON j.target = l.target AND j.stage_id = l.stage_id AND j.stage_ts = l.stage_ts
         GROUP BY 1, 2),
cfg AS (SELECT lower(target) AS t, max(parts) AS config_parts FROM transfer_config GROUP BY 1)
SELECT u.target, u.stage_id, u.ledger_parts, cfg.config_parts,
       cfg.config_parts IS NULL OR cfg.config_parts <> u.ledger_parts AS changed
FROM used u LEFT JOIN cfg ON lower(u.target) = cfg.t
