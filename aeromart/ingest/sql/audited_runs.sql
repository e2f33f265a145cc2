-- The run ledger after all pages, without the end times, which depend on the clock.
-- uses: ingest_run, inspected_pages
SELECT * EXCLUDE (execution_end) FROM run_ledger
UNION ALL BY NAME
SELECT ingest_run.* EXCLUDE (page_id, batch_id), fetched_at AS execution_start
FROM ingest_run JOIN inspected_pages USING (page_id)
