-- Referenced targets and whether their config asks to replace them.
WITH cfg AS (SELECT lower(target) AS t, min(CASE WHEN trunc THEN 'replace' ELSE 'append' END) AS mode
             FROM transfer_config GROUP BY 1)
SELECT c.ref_table AS target, c.ref_column, c.table_name AS referenced_by, c.column_name, cfg.mode,
       coalesce(cfg.mode = 'replace', false) AS refused
FROM column_catalog c LEFT JOIN cfg ON lower(c.ref_table) = cfg.t
WHERE c.ref_table IS NOT NULL
