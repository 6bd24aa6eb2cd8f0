-- The audit extract landed as it is stored, every row as often as it occurs.
SELECT logged_at, actor, action, object_name, row_ref, detail FROM src_audit
