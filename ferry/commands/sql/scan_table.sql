-- Every stored account row, as stored.
SELECT * FROM src_accounts
