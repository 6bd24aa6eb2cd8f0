"""DataFrame → DataFrame operators of a load: columns, rows, checks, batches, ledger."""
