-- Keys in both movement source and target whose latest converted source row differs from the target row.
WITH l AS (SELECT DISTINCT ON (movement_id) * FROM src_movements WHERE movement_id IS NOT NULL
           ORDER BY movement_id, extracted_at DESC),
c AS (SELECT movement_id, booked_at, account_id, amount, quantity,
             quantity IS NOT NULL AND (quantity < -32768 OR quantity > 32767) AS fq,
             TRY_CAST(replace(booked_on, '0000-00-00', '1970-01-01') AS DATE) AS booked_on,
             booked_on IS NOT NULL AND TRY_CAST(replace(booked_on, '0000-00-00', '1970-01-01') AS DATE) IS NULL AS fb,
             lower(trim(status)) AS status, coalesce(length(lower(trim(status))) > 12, false) AS fs,
             CASE WHEN lower(trim(is_reversal)) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
                  WHEN lower(trim(is_reversal)) IN ('f', 'false', 'n', 'no', 'off', '0') THEN false END AS is_reversal,
             is_reversal IS NOT NULL AND lower(trim(is_reversal)) NOT IN
               ('t', 'true', 'y', 'yes', 'on', '1', 'f', 'false', 'n', 'no', 'off', '0') AS fr,
             "limit", "RefCode", coalesce(length("RefCode") > 24, false) AS fc, memo
      FROM l),
j AS (SELECT c.movement_id, list_sort(list_filter([
        CASE WHEN c.booked_at IS DISTINCT FROM d.booked_at THEN 'booked_at' END,
        CASE WHEN c.account_id IS DISTINCT FROM d.account_id THEN 'account_id' END,
        CASE WHEN c.amount IS DISTINCT FROM d.amount THEN 'amount' END,
        CASE WHEN c.fq OR c.quantity IS DISTINCT FROM d.quantity THEN 'quantity' END,
        CASE WHEN c.fb OR c.booked_on IS DISTINCT FROM d.booked_on THEN 'booked_on' END,
        CASE WHEN c.fs OR c.status IS DISTINCT FROM d.status THEN 'status' END,
        CASE WHEN c.fr OR c.is_reversal IS DISTINCT FROM d.is_reversal THEN 'is_reversal' END,
        CASE WHEN c."limit" IS DISTINCT FROM d."limit" THEN 'limit' END,
        CASE WHEN c.fc OR c."RefCode" IS DISTINCT FROM d."RefCode" THEN 'RefCode' END,
        CASE WHEN c.memo IS DISTINCT FROM d.memo THEN 'memo' END], lambda x: x IS NOT NULL)) AS columns
      FROM c JOIN dest_movements d USING (movement_id))
SELECT movement_id, columns FROM j WHERE len(columns) > 0
