-- The audit target after the replace: every audit row if all fit the target, else nothing.
WITH bad AS (SELECT count(*) AS n FROM src_audit WHERE logged_at IS NULL OR action IS NULL OR length(action) > 8)
SELECT logged_at, action, actor, object_name, row_ref, detail FROM src_audit WHERE (SELECT n FROM bad) = 0
