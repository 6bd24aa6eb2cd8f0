-- The order store replaced as one: rows written, invalid and orphaned per table.
WITH n AS (SELECT n_nationkey AS k, n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM region WHERE r_regionkey IS NOT NULL) AS orphan FROM nation),
c AS (SELECT c_custkey AS k, coalesce(c_acctbal < 0, false) AS bad,
  c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT k FROM n WHERE NOT orphan AND k IS NOT NULL) AS orphan FROM customer),
s AS (SELECT s_suppkey AS k, coalesce(s_acctbal < 0, false) AS bad,
  s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT k FROM n WHERE NOT orphan AND k IS NOT NULL) AS orphan FROM supplier),
o AS (SELECT o_orderkey AS k,
  o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT k FROM c WHERE NOT bad AND NOT orphan) AS orphan FROM orders),
l AS (SELECT (l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT k FROM o WHERE NOT orphan))
  OR (l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM part))
  OR (l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT k FROM s WHERE NOT bad AND NOT orphan)) AS orphan FROM lineitem),
every(target, level, bad, orphan) AS (
  SELECT 'region', 1, false, false FROM region UNION ALL SELECT 'part', 1, false, false FROM part
  UNION ALL SELECT 'nation', 2, false, orphan FROM n UNION ALL SELECT 'customer', 3, bad, orphan FROM c
  UNION ALL SELECT 'supplier', 3, bad, orphan FROM s UNION ALL SELECT 'orders', 4, false, orphan FROM o
  UNION ALL SELECT 'lineitem', 5, false, orphan FROM l)
SELECT target, level, count(*) AS total, count(*) FILTER (WHERE NOT bad AND NOT orphan) AS rows,
       count(*) FILTER (WHERE bad) AS invalid, count(*) FILTER (WHERE orphan AND NOT bad) AS orphaned
FROM every GROUP BY target, level
