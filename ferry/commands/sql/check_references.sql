-- Movement account ids with no account row, and how many movements hold each.
SELECT account_id, count(*) AS rows FROM src_movements
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM src_accounts)
GROUP BY account_id
