-- Config rows pairing src_X with dest_X, keyed by the target's only key column.
WITH t AS (SELECT table_name, count(*) FILTER (WHERE is_key) AS keys,
                  max(column_name) FILTER (WHERE is_key) AS k FROM column_catalog GROUP BY table_name)
SELECT s.table_name AS source, d.table_name AS target, CASE WHEN d.keys = 1 THEN d.k END AS pkey,
       CAST(1 AS DECIMAL(10,2)) AS priority, 1 AS parts, true AS trunc,
       CAST(NULL AS VARCHAR) AS condition, CAST(NULL AS INTEGER) AS batchsize
FROM t s JOIN t d ON s.table_name LIKE 'src\_%' ESCAPE '\' AND d.table_name LIKE 'dest\_%' ESCAPE '\'
 AND substr(s.table_name, 5) = substr(d.table_name, 6)
