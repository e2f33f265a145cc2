-- The usage ledger after all pages.
-- uses: replayed_runs
WITH last_runs AS (
    SELECT DISTINCT ON (source_name) * FROM replayed_runs ORDER BY source_name, turn DESC
),
last_successes AS (
    SELECT DISTINCT ON (source_name) * FROM replayed_runs
    WHERE execution_status = 'SUCCESS'
    ORDER BY source_name, turn DESC
)
SELECT source_name,
    if(run.turn IS NULL, requests_used_this_month, run.counter) AS requests_used_this_month,
    coalesce(run.run_month, usage_month) AS usage_month,
    coalesce(success.fetched_at, last_successful_run) AS last_successful_run,
    coalesce(success.batch_id, last_batch_id) AS last_batch_id
FROM usage_ledger
LEFT JOIN last_runs AS run USING (source_name)
LEFT JOIN last_successes AS success USING (source_name)
