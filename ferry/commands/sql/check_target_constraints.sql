-- Violations per declared constraint of the movement target over converted movements.
WITH s AS (
  SELECT *, lower(trim(status)) AS st,
         TRY_CAST(replace(booked_on, '0000-00-00', '1970-01-01') AS DATE) AS bo
  FROM src_movements),
k AS (SELECT movement_id, count(*) AS n FROM src_movements WHERE movement_id IS NOT NULL GROUP BY 1),
p AS (SELECT account_id FROM src_accounts WHERE account_id > 0)
SELECT 'not_null' AS constraint_kind, 'movement_id' AS column_name, count(*) FILTER (WHERE movement_id IS NULL) AS violations FROM s
UNION ALL SELECT 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM s
UNION ALL SELECT 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM s
UNION ALL SELECT 'char_max', 'status', count(*) FILTER (WHERE length(st) > 12) FROM s
UNION ALL SELECT 'char_max', 'RefCode', count(*) FILTER (WHERE length("RefCode") > 24) FROM s
UNION ALL SELECT 'check', 'limit', count(*) FILTER (WHERE "limit" < 0) FROM s
UNION ALL SELECT 'reference', 'account_id',
  count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM p)) FROM s
UNION ALL SELECT 'cast', 'quantity', count(*) FILTER (WHERE quantity < -32768 OR quantity > 32767) FROM s
UNION ALL SELECT 'cast', 'booked_on', count(*) FILTER (WHERE booked_on IS NOT NULL AND bo IS NULL) FROM s
UNION ALL SELECT 'cast', 'is_reversal', count(*) FILTER (WHERE is_reversal IS NOT NULL AND lower(trim(is_reversal))
  NOT IN ('t', 'true', 'y', 'yes', 'on', '1', 'f', 'false', 'n', 'no', 'off', '0')) FROM s
UNION ALL SELECT 'key_null', 'movement_id', count(*) FILTER (WHERE movement_id IS NULL) FROM s
UNION ALL SELECT 'key_repeated', 'movement_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM k
UNION ALL SELECT 'key_existing', 'movement_id',
  count(*) FILTER (WHERE movement_id IN (SELECT movement_id FROM dest_movements)) FROM s
