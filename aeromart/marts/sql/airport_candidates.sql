-- Every distinct description of an airport.
-- uses: stg_flights
WITH sides (airport_iata, airport_icao, airport_name, timezone) AS (
    SELECT departure_airport_iata, departure_airport_icao, departure_airport_name,
        departure_timezone
    FROM stg_flights
    UNION ALL
    SELECT arrival_airport_iata, arrival_airport_icao, arrival_airport_name, arrival_timezone
    FROM stg_flights
)
SELECT *, if(timezone[1] IN ('+', '-'), NULL, timezone) AS clean_timezone, count(*) AS mentions
FROM sides WHERE airport_iata IS NOT NULL GROUP BY ALL
