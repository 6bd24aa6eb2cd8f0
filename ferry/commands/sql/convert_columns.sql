-- Movements with every comment template applied: dates read, status trimmed and lower-cased.
SELECT movement_id, account_id, amount, quantity,
       TRY_CAST(replace(booked_on, '0000-00-00', '1970-01-01') AS DATE) AS booked_on, booked_at,
       lower(trim(status)) AS status, is_reversal, "limit", "RefCode", memo, extracted_at
FROM src_movements
