-- Account flags read from boolean text.
SELECT account_id,
       CASE WHEN lower(trim(is_active)) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
            WHEN lower(trim(is_active)) IN ('f', 'false', 'n', 'no', 'off', '0') THEN false END AS is_active
FROM src_accounts
