-- One typed listing per raw row.
WITH records AS (
    SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS record
    FROM flights_raw
),
texts AS (
    SELECT
        raw_id, batch_id, pipeline_run_id, ingestion_timestamp,
        record ->> '$.flight_date' AS flight_date,
        record ->> '$.flight_status' AS flight_status,
        record ->> '$.departure.airport' AS departure_airport_name,
        record ->> '$.departure.iata' AS departure_airport_iata,
        record ->> '$.departure.icao' AS departure_airport_icao,
        record ->> '$.departure.timezone' AS departure_timezone,
        record ->> '$.departure.terminal' AS departure_terminal,
        record ->> '$.departure.gate' AS departure_gate,
        record ->> '$.departure.delay' AS departure_delay_minutes,
        record ->> '$.departure.scheduled' AS departure_scheduled,
        record ->> '$.departure.estimated' AS departure_estimated,
        record ->> '$.departure.actual' AS departure_actual,
        record ->> '$.arrival.airport' AS arrival_airport_name,
        record ->> '$.arrival.iata' AS arrival_airport_iata,
        record ->> '$.arrival.icao' AS arrival_airport_icao,
        record ->> '$.arrival.timezone' AS arrival_timezone,
        record ->> '$.arrival.terminal' AS arrival_terminal,
        record ->> '$.arrival.gate' AS arrival_gate,
        record ->> '$.arrival.delay' AS arrival_delay_minutes,
        record ->> '$.arrival.scheduled' AS arrival_scheduled,
        record ->> '$.arrival.estimated' AS arrival_estimated,
        record ->> '$.arrival.actual' AS arrival_actual,
        nullif(record ->> '$.airline.name', 'empty') AS airline_name,
        record ->> '$.airline.iata' AS airline_iata,
        record ->> '$.airline.icao' AS airline_icao,
        record ->> '$.flight.number' AS flight_number,
        record ->> '$.flight.iata' AS flight_iata,
        record ->> '$.flight.icao' AS flight_icao,
        record ->> '$.flight.codeshared.airline_name' AS codeshare_airline_name,
        record ->> '$.flight.codeshared.airline_iata' AS codeshare_airline_iata,
        record ->> '$.flight.codeshared.airline_icao' AS codeshare_airline_icao,
        record ->> '$.flight.codeshared.flight_number' AS codeshare_flight_number,
        coalesce(json_exists(record, '$.flight.codeshared'), false) AS is_codeshare,
        record ->> '$.aircraft.registration' AS aircraft_registration,
        record ->> '$.aircraft.icao24' AS aircraft_icao24,
        record ->> '$.aircraft.iata' AS aircraft_type_iata,
        record ->> '$.aircraft.icao' AS aircraft_type_icao
    FROM records
),
time_parts AS (
    SELECT raw_id, regexp_extract(
        COLUMNS('_(scheduled|estimated|actual)$'),
        '^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
        ['clock', 'sign', 'hours', 'minutes']
    )
    FROM texts
),
times AS (
    SELECT raw_id, list_transform([COLUMNS(* EXCLUDE (raw_id))], lambda part:
        (try_cast(part.clock AS TIMESTAMP) - to_minutes(
            (part.sign || '1')::INT * (('0' || part.hours)::INT * 60 + ('0' || part.minutes)::INT)
        )) AT TIME ZONE 'UTC'
    )[1] AS "\0"
    FROM time_parts
)
SELECT texts.* REPLACE (
    try_cast(regexp_extract(flight_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS flight_date,
    try_cast(round(try_cast(departure_delay_minutes AS DOUBLE)) AS BIGINT)
        AS departure_delay_minutes,
    try_cast(round(try_cast(arrival_delay_minutes AS DOUBLE)) AS BIGINT)
        AS arrival_delay_minutes,
    times.departure_scheduled AS departure_scheduled,
    times.departure_estimated AS departure_estimated,
    times.departure_actual AS departure_actual,
    times.arrival_scheduled AS arrival_scheduled,
    times.arrival_estimated AS arrival_estimated,
    times.arrival_actual AS arrival_actual
)
FROM texts JOIN times USING (raw_id)
