-- The preferred description of each airframe.
-- uses: stg_flights
SELECT DISTINCT ON (aircraft_icao24) aircraft_icao24, COLUMNS('aircraft_(registration|type)')
FROM stg_flights
WHERE aircraft_icao24 IS NOT NULL
ORDER BY ALL
