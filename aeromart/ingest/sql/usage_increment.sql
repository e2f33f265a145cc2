-- The usage ledger with the requests of all good pages.
-- uses: inspected_pages
WITH fetches AS (
    SELECT source_name, sum(coalesce(requests_made, 1))::BIGINT AS requests,
        max(fetched_at) AS fetched, arg_max(batch_id, fetched_at) AS batch
    FROM inspected_pages WHERE is_good GROUP BY ALL
)
SELECT source_name, requests_used_this_month + coalesce(requests, 0) AS requests_used_this_month,
    usage_month, coalesce(fetched, last_successful_run) AS last_successful_run,
    coalesce(batch, last_batch_id) AS last_batch_id, coalesce(fetched, updated_at) AS updated_at
FROM usage_ledger LEFT JOIN fetches USING (source_name)
