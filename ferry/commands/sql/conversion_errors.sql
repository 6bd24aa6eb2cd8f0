-- Values that cannot be converted, per config pair and column that needs converting.
WITH a AS (
  SELECT opened_on, is_active,
         opened_on IS NOT NULL AND TRY_CAST(replace(opened_on, '0000-00-00', '1970-01-01') AS DATE) IS NULL AS bad_o,
         is_active IS NOT NULL AND lower(trim(is_active)) NOT IN
           ('t', 'true', 'y', 'yes', 'on', '1', 'f', 'false', 'n', 'no', 'off', '0') AS bad_a
  FROM src_accounts),
m AS (
  SELECT booked_on, is_reversal,
         booked_on IS NOT NULL AND TRY_CAST(replace(booked_on, '0000-00-00', '1970-01-01') AS DATE) IS NULL AS bad_b,
         is_reversal IS NOT NULL AND lower(trim(is_reversal)) NOT IN
           ('t', 'true', 'y', 'yes', 'on', '1', 'f', 'false', 'n', 'no', 'off', '0') AS bad_r
  FROM src_movements)
SELECT 'src_accounts' AS source, 'dest_accounts' AS target, 'opened_on' AS column_name,
       count(*) FILTER (WHERE bad_o) AS bad_rows,
       coalesce(list_sort(list(DISTINCT opened_on) FILTER (WHERE bad_o)), []) AS bad_values FROM a
UNION ALL SELECT 'src_accounts', 'dest_accounts', 'is_active', count(*) FILTER (WHERE bad_a),
       coalesce(list_sort(list(DISTINCT is_active) FILTER (WHERE bad_a)), []) FROM a
UNION ALL SELECT 'src_movements', 'dest_movements', 'booked_on', count(*) FILTER (WHERE bad_b),
       coalesce(list_sort(list(DISTINCT booked_on) FILTER (WHERE bad_b)), []) FROM m
UNION ALL SELECT 'src_movements', 'dest_movements', 'status', 0, []::VARCHAR[]
UNION ALL SELECT 'src_movements', 'dest_movements', 'is_reversal', count(*) FILTER (WHERE bad_r),
       coalesce(list_sort(list(DISTINCT is_reversal) FILTER (WHERE bad_r)), []) FROM m
UNION ALL SELECT 'src_movements', 'dest_movements_void', 'booked_on', count(*) FILTER (WHERE bad_b),
       coalesce(list_sort(list(DISTINCT booked_on) FILTER (WHERE bad_b)), []) FROM m
UNION ALL SELECT 'src_movements', 'dest_movements_void', 'status', 0, []::VARCHAR[]
