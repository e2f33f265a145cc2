-- One raw row per record of each good page.
-- uses: inspected_pages
SELECT page_id, record_index, concat('page-', page_id, '-', record_index) AS raw_id, source_name,
    '/v1/flights' AS source_endpoint, batch_id, pipeline_run_id, fetched_at AS ingestion_timestamp,
    coalesce((page -> concat('$.data[', record_index, ']'))::VARCHAR, 'null') AS raw_payload
FROM (SELECT *, unnest(range(actual_count)) AS record_index FROM inspected_pages WHERE is_good)
