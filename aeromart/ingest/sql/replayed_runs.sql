-- Each source's runs, taken one after the other from its ledger row, which is turn 0.
-- uses: inspected_pages
WITH RECURSIVE queue AS (
    SELECT * EXCLUDE (body, page), strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS run_month,
        row_number() OVER (PARTITION BY source_name ORDER BY fetched_at, page_id) AS turn
    FROM inspected_pages
),
states (source_name, turn, usage_month, found, status, counter) AS (
    SELECT source_name, 0::BIGINT, usage_month, NULL::BIGINT, NULL::VARCHAR,
        requests_used_this_month
    FROM usage_ledger
    UNION ALL
    SELECT run.source_name, run.turn, run.run_month,
        if(before.usage_month = run.run_month, before.counter, 0) AS at_start,
        CASE
            WHEN at_start IS NULL OR at_start >= 100 THEN 'SKIPPED'
            WHEN run.is_good THEN 'SUCCESS'
            ELSE 'FAILED'
        END AS outcome,
        at_start + (outcome = 'SUCCESS')::INT
    FROM states AS before
    JOIN queue AS run ON run.source_name = before.source_name AND run.turn = before.turn + 1
)
SELECT queue.*, coalesce(status, 'SKIPPED') AS execution_status, counter
FROM queue LEFT JOIN states USING (source_name, turn)
