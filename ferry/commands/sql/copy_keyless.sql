-- Audit rows whose action is an update, every copy kept, values as stored.
SELECT logged_at, actor, action, object_name, row_ref, detail FROM src_audit
WHERE coalesce(lower(trim(action)) = 'update', false)
