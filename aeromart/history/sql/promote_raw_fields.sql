-- The live positions that are numbers on the globe. Times without an offset need a UTC session.
-- uses: stg_flights
WITH positions AS (
    SELECT raw_id, try(raw_payload -> '$.live') AS live,
        list_transform(['latitude', 'longitude', 'altitude'], lambda key: if(
            json_type(live, '$.' || key) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(live ->> ('$.' || key) AS DOUBLE), NULL)) AS numbers
    FROM flights_raw
)
SELECT raw_id, flight_date, flight_icao,
    try_cast(live ->> '$.updated' AS TIMESTAMPTZ) AS position_time,
    numbers[1] AS latitude, numbers[2] AS longitude, numbers[3] AS altitude,
    if(json_type(live, '$.is_ground') = 'BOOLEAN', (live ->> '$.is_ground') = 'true', NULL)
        AS is_ground
FROM positions JOIN stg_flights USING (raw_id)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
