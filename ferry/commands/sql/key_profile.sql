-- Key profile of each keyed config source that exists.
WITH m AS (SELECT movement_id AS k, count(*) AS n FROM src_movements GROUP BY 1),
a AS (SELECT account_id AS k, count(*) AS n FROM src_accounts GROUP BY 1)
SELECT 'src_accounts' AS source, 'account_id' AS pkey, sum(n)::BIGINT AS rows, count(k) AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
       coalesce(sum(n) FILTER (WHERE k <= 0), 0)::BIGINT AS non_positive, min(k) AS min_key, max(k) AS max_key
FROM a
UNION ALL
SELECT 'src_movements', 'movement_id', sum(n)::BIGINT, count(k),
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1),
       coalesce(sum(n) FILTER (WHERE k <= 0), 0)::BIGINT, min(k), max(k)
FROM m
