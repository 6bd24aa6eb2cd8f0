-- Highest committed key per target and part over the whole ledger.
SELECT target, part, max(lastseq) AS lastseq FROM job_ledger GROUP BY target, part
