-- Departure delays per origin and local hour.
-- uses: physical_flights, airport_timezone_repair
SELECT origin, hour(departure_scheduled AT TIME ZONE timezone) AS local_hour, count(*) AS flights,
    count(departure_delay_minutes) AS known_delays,
    avg(departure_delay_minutes) AS mean_departure_delay,
    avg((departure_delay_minutes >= 15)::INT) AS late_share
FROM physical_flights JOIN airport_timezone_repair ON airport_iata = origin
WHERE departure_scheduled IS NOT NULL
GROUP BY ALL
