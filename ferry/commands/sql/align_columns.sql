-- Movement rows in the movement target's declared column order.
SELECT movement_id, booked_at, account_id, amount, quantity, booked_on, status, is_reversal,
       "limit", "RefCode", memo
FROM src_movements
