-- Whether each source may run on 2026-12-30.
SELECT names.source_name,
    ledger.source_name IS NOT NULL AS has_ledger_row,
    CASE WHEN usage_month = '2026-12' THEN requests_used_this_month WHEN has_ledger_row THEN 0 END
        AS requests_used,
    coalesce(requests_used < 100, false) AS allowed,
    if(allowed, 100 - requests_used, 0) AS remaining
FROM (SELECT source_name FROM usage_ledger UNION SELECT source_name FROM api_pages) AS names
LEFT JOIN usage_ledger AS ledger ON ledger.source_name = names.source_name
