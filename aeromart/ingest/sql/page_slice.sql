-- The first 100 records of each source.
-- uses: unpacked_records
SELECT source_name,
    row_number() OVER (
        PARTITION BY source_name ORDER BY ingestion_timestamp, page_id, record_index
    ) - 1 AS record_offset,
    page_id, record_index, raw_payload ->> '$.flight.icao' AS flight_icao
FROM unpacked_records
QUALIFY record_offset < 100
