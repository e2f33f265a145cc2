-- Flights with credible actual times, as microseconds since the epoch.
-- uses: physical_flights
SELECT raw_id, operating_carrier, upper(aircraft_icao24) AS aircraft_icao24, departure_actual,
    epoch_us(departure_actual) AS up, epoch_us(arrival_actual) AS down
FROM physical_flights
WHERE down - up BETWEEN 1 AND 86400000000
