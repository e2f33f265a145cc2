-- The winning listing of each date, flight code and route, with its dimension keys.
-- uses: operated_listings
SELECT DISTINCT ON (flight_date, flight_identifier, origin, destination) *,
    md5(origin) AS departure_airport_key, md5(destination) AS arrival_airport_key,
    md5(coalesce(airline_iata, airline_icao)) AS airline_key, md5(aircraft_icao24) AS aircraft_key
FROM operated_listings
ORDER BY is_codeshare, airline_iata, ingestion_timestamp DESC, raw_id
