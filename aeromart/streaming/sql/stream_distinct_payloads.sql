-- Each distinct record text.
SELECT md5(raw_payload) AS payload_hash,
    first(raw_id ORDER BY ingestion_timestamp, raw_id) AS first_raw_id, count(*) AS copies,
    min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM flights_raw GROUP BY raw_payload
