-- The operating and the marketing airline of each physical flight.
-- uses: physical_flights, stg_flights, airline_dimension_rows
WITH carriers AS (
    SELECT DISTINCT ON (carrier) upper(coalesce(airline_iata, airline_icao)) AS carrier, *
    FROM airline_dimension_rows
    ORDER BY coalesce(airline_iata, airline_icao)
)
SELECT raw_id, operating_carrier, carriers.airline_key AS operating_airline_key,
    carriers.airline_name AS operating_airline_name,
    md5(coalesce(listing.airline_iata, listing.airline_icao)) AS marketing_airline_key
FROM physical_flights
JOIN stg_flights AS listing USING (raw_id)
LEFT JOIN carriers ON carrier = operating_carrier
