-- Each movement's latest version, converted, unless that version is void or has no status.
SELECT DISTINCT movement_id, account_id, amount, quantity,
       TRY_CAST(replace(booked_on, '0000-00-00', '1970-01-01') AS DATE) AS booked_on, booked_at,
       lower(trim(status)) AS status, is_reversal, "limit", "RefCode", memo, extracted_at
FROM (SELECT * FROM src_movements
      QUALIFY rank() OVER (PARTITION BY movement_id ORDER BY extracted_at DESC) = 1) m
WHERE lower(trim(m.status)) <> 'void'
