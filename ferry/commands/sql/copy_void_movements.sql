-- The void-movement target after its replace: void or negative movements above key 0, converted.
SELECT movement_id, account_id, amount, quantity,
       CAST(replace(booked_on, '0000-00-00', '1970-01-01') AS DATE) AS booked_on,
       lower(trim(status)) AS status
FROM src_movements
WHERE coalesce(lower(trim(status)) = 'void' OR amount < 0, false) AND movement_id > 0
