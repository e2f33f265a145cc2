-- The outcome of each page.
-- uses: replayed_runs
SELECT page_id, pipeline_run_id, source_name, batch_id, execution_status,
    if(execution_status = 'SKIPPED', 0, coalesce(actual_count, 0)) AS rows_extracted,
    if(execution_status = 'SUCCESS', rows_extracted, 0) AS rows_loaded,
    rows_extracted - rows_loaded AS rows_rejected,
    CASE
        WHEN execution_status = 'SKIPPED' THEN 'Monthly API quota exhausted'
        WHEN verdict = 'no_body' THEN 'The fetch returned no response'
        WHEN verdict = 'bad_json' THEN 'The response is not one complete JSON object'
        WHEN verdict = 'no_data' THEN 'The response has no array ''data'''
        WHEN verdict = 'no_count' THEN 'The response has no ''pagination.count'''
    END AS failure_reason
FROM replayed_runs
