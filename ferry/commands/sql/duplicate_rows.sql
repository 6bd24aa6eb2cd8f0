-- Exact repeats per source extract, NULL equal to NULL.
WITH a AS (SELECT *, count(*) AS c FROM src_accounts GROUP BY ALL),
m AS (SELECT *, count(*) AS c FROM src_movements GROUP BY ALL),
u AS (SELECT *, count(*) AS c FROM src_audit GROUP BY ALL)
SELECT 'src_accounts' AS table_name, sum(c)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(c) - count(*))::BIGINT AS extra_copies, count(*) FILTER (WHERE c > 1) AS repeated_groups FROM a
UNION ALL
SELECT 'src_movements', sum(c)::BIGINT, count(*), (sum(c) - count(*))::BIGINT, count(*) FILTER (WHERE c > 1) FROM m
UNION ALL
SELECT 'src_audit', sum(c)::BIGINT, count(*), (sum(c) - count(*))::BIGINT, count(*) FILTER (WHERE c > 1) FROM u
