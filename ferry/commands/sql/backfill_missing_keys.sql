-- Latest version of every qualifying movement key the target lacks, and whether it fits the target.
WITH cand AS (SELECT * FROM src_movements
              WHERE coalesce(lower(trim(status)) <> 'void', false) AND movement_id IS NOT NULL
                AND movement_id NOT IN (SELECT movement_id FROM dest_movements)),
l AS (SELECT DISTINCT ON (movement_id) * FROM cand ORDER BY movement_id, extracted_at DESC)
SELECT movement_id, extracted_at,
       NOT (account_id IS NULL
            OR account_id NOT IN (SELECT account_id FROM src_accounts WHERE account_id > 0)
            OR amount IS NULL
            OR coalesce(quantity < -32768 OR quantity > 32767, false)
            OR (is_reversal IS NOT NULL AND lower(trim(is_reversal)) NOT IN
                ('t', 'true', 'y', 'yes', 'on', '1', 'f', 'false', 'n', 'no', 'off', '0'))
            OR (booked_on IS NOT NULL AND TRY_CAST(replace(booked_on, '0000-00-00', '1970-01-01') AS DATE) IS NULL)
            OR coalesce(length(lower(trim(status))) > 12, false) OR coalesce(length("RefCode") > 24, false)
            OR coalesce("limit" < 0, false)) AS inserted
FROM l
