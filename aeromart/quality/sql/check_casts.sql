-- Values that are present in a record but null in its listing, and records that are not JSON.
-- uses: stg_flights
WITH fields AS (
    SELECT raw_id, flights_raw.batch_id,
        CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS record,
        unnest(['flight_date', 'departure.delay', 'departure.scheduled', 'departure.estimated',
            'departure.actual', 'arrival.delay', 'arrival.scheduled', 'arrival.estimated',
            'arrival.actual']) AS field_path,
        unnest([flight_date IS NULL, departure_delay_minutes IS NULL, departure_scheduled IS NULL,
            departure_estimated IS NULL, departure_actual IS NULL, arrival_delay_minutes IS NULL,
            arrival_scheduled IS NULL, arrival_estimated IS NULL, arrival_actual IS NULL
        ]) AS is_null
    FROM flights_raw JOIN stg_flights USING (raw_id)
)
SELECT raw_id, field_path,
    if(json_type(record, '$.' || field_path) = 'VARCHAR', record ->> ('$.' || field_path), NULL)
        AS raw_value,
    batch_id
FROM fields WHERE is_null AND json_type(record, '$.' || field_path) <> 'NULL'
UNION ALL
SELECT raw_id, '$', NULL, batch_id FROM flights_raw WHERE NOT json_valid(raw_payload)
