-- Every record of every good page.
-- uses: unpacked_records
SELECT page_id, record_index, source_name, batch_id, pipeline_run_id, ingestion_timestamp,
    raw_payload ->> '$.flight.icao' AS flight_icao,
    raw_payload ->> '$.flight_status' AS flight_status
FROM unpacked_records
