-- The account target after the append: accounts above the stored mark, flags and dates converted.
WITH mark AS (SELECT coalesce(max(lastseq), 0) AS m FROM job_ledger WHERE target = 'dest_accounts' AND part = 0)
SELECT account_id, branch_code, account_code, holder_name,
       CASE WHEN lower(trim(is_active)) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
            WHEN lower(trim(is_active)) IN ('f', 'false', 'n', 'no', 'off', '0') THEN false END AS is_active,
       CAST(replace(opened_on, '0000-00-00', '1970-01-01') AS DATE) AS opened_on, credit_limit,
       CAST(NULL AS VARCHAR) AS migrated_note
FROM src_accounts WHERE account_id > (SELECT m FROM mark)
