-- Each counter beside the latest reading plus the successful runs since.
WITH readings AS (
    SELECT DISTINCT ON (source_name, usage_month) * FROM provider_usage
    WHERE requests_counted IS NOT NULL
    ORDER BY source_name, usage_month, reported_at DESC, report_id DESC
),
updated AS (
    SELECT source_name, usage_month, report_id, requests_counted + (
        SELECT count(*) FROM run_ledger AS run
        WHERE run.source_name = readings.source_name AND execution_status = 'SUCCESS'
            AND execution_start >= reported_at
            AND strftime(execution_start AT TIME ZONE 'UTC', '%Y-%m') = usage_month
    ) AS counted
    FROM readings
)
SELECT source_name, usage_month, requests_used_this_month AS tracked, report_id,
    coalesce(counted, tracked) AS reconciled, counted - tracked AS drift
FROM usage_ledger LEFT JOIN updated USING (source_name, usage_month)
