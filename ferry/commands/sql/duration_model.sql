-- Least-squares line of elapsed seconds on rows per target, over completed jobs.
WITH l AS (SELECT DISTINCT ON (job_id) * FROM job_ledger ORDER BY job_id, seq DESC),
t AS (SELECT target, CAST(rows AS DOUBLE) AS x, elapsed_us / 1e6 AS y FROM l
      WHERE state = 'completed' AND elapsed_us IS NOT NULL),
g AS (SELECT target, count(*) AS jobs, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM t GROUP BY 1)
SELECT target, jobs,
       CASE WHEN vx > 0 THEN my - cxy / vx * mx ELSE my END AS intercept_s,
       CASE WHEN vx > 0 THEN cxy / vx END AS seconds_per_row,
       CASE WHEN vy = 0 THEN NULL WHEN vx = 0 THEN 0.0 ELSE cxy * cxy / (vx * vy) END AS r2
FROM g
