-- Every selected movement (distinct rows above each part's mark) with its refusal reasons.
WITH marks AS (SELECT part, max(lastseq) AS m FROM job_ledger WHERE target = 'dest_movements' GROUP BY part),
sel AS (SELECT DISTINCT s.* FROM src_movements s
        LEFT JOIN marks ON marks.part = ((s.movement_id % 4) + 4) % 4
        WHERE coalesce(lower(trim(s.status)) <> 'void', false) AND s.movement_id > coalesce(marks.m, 0)),
k AS (SELECT movement_id, count(*) AS n FROM sel GROUP BY 1),
r AS (SELECT sel.movement_id, sel.extracted_at, list_sort(list_distinct(list_filter([
        CASE WHEN sel.movement_id IS NULL THEN 'null_key' END,
        CASE WHEN k.n > 1 THEN 'duplicate_key' END,
        CASE WHEN sel.movement_id IN (SELECT movement_id FROM dest_movements) THEN 'existing_key' END,
        CASE WHEN sel.account_id IS NULL THEN 'null_account' END,
        CASE WHEN sel.account_id IS NOT NULL AND sel.account_id NOT IN
             (SELECT account_id FROM src_accounts WHERE account_id > 0) THEN 'orphan_account' END,
        CASE WHEN sel.amount IS NULL THEN 'null_amount' END,
        CASE WHEN (sel.quantity < -32768 OR sel.quantity > 32767)
               OR (sel.is_reversal IS NOT NULL AND lower(trim(sel.is_reversal)) NOT IN
                   ('t', 'true', 'y', 'yes', 'on', '1', 'f', 'false', 'n', 'no', 'off', '0'))
               OR (sel.booked_on IS NOT NULL AND
                   TRY_CAST(replace(sel.booked_on, '0000-00-00', '1970-01-01') AS DATE) IS NULL) THEN 'bad_value' END,
        CASE WHEN length(lower(trim(sel.status))) > 12 OR length(sel."RefCode") > 24 THEN 'too_long' END,
        CASE WHEN sel."limit" < 0 THEN 'check_failed' END], lambda x: x IS NOT NULL))) AS reasons
      FROM sel LEFT JOIN k USING (movement_id))
SELECT movement_id, extracted_at, len(reasons) = 0 AS accepted, reasons FROM r
