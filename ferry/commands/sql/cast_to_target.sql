-- Converted movements cast to the movement target's types, with the failing columns named.
WITH c AS (
  SELECT movement_id, extracted_at,
         quantity IS NOT NULL AND (quantity < -32768 OR quantity > 32767) AS bad_q,
         is_reversal IS NOT NULL AND lower(trim(is_reversal)) NOT IN
           ('t', 'true', 'y', 'yes', 'on', '1', 'f', 'false', 'n', 'no', 'off', '0') AS bad_r,
         length(lower(trim(status))) > 12 AS bad_s,
         length("RefCode") > 24 AS bad_c,
         quantity, is_reversal, lower(trim(status)) AS status
  FROM src_movements)
SELECT movement_id, extracted_at,
       CASE WHEN bad_q THEN NULL ELSE CAST(quantity AS SMALLINT) END AS quantity,
       CASE WHEN lower(trim(is_reversal)) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
            WHEN lower(trim(is_reversal)) IN ('f', 'false', 'n', 'no', 'off', '0') THEN false END AS is_reversal,
       CASE WHEN coalesce(bad_s, false) THEN NULL ELSE status END AS status,
       list_sort(list_filter([CASE WHEN coalesce(bad_c, false) THEN 'RefCode' END,
                              CASE WHEN bad_r THEN 'is_reversal' END,
                              CASE WHEN bad_q THEN 'quantity' END,
                              CASE WHEN coalesce(bad_s, false) THEN 'status' END], lambda x: x IS NOT NULL)) AS failed
FROM c
