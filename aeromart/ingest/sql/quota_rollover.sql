-- The usage ledger on 2026-12-30.
SELECT * FROM usage_ledger WHERE usage_month = '2026-12'
UNION ALL
SELECT source_name, 0, '2026-12', last_successful_run, last_batch_id,
    TIMESTAMPTZ '2026-12-30 00:00:00+00'
FROM usage_ledger WHERE usage_month IS DISTINCT FROM '2026-12'
