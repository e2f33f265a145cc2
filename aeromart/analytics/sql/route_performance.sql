-- Volume, competition and delay percentiles per route.
-- uses: physical_flights
WITH routes AS (
    SELECT origin, destination, count(*) AS flights, count(DISTINCT operating_carrier) AS carriers,
        count(*) FILTER (flight_status = 'cancelled') AS cancelled,
        avg((epoch_us(arrival_scheduled) - epoch_us(departure_scheduled)) / 6e7)
            FILTER (arrival_scheduled > departure_scheduled) AS mean_scheduled_minutes,
        list(arrival_delay_minutes ORDER BY arrival_delay_minutes)
            FILTER (arrival_delay_minutes IS NOT NULL) AS delays
    FROM physical_flights GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_arrival_delay,
    delays[(9 * len(delays) + 9) // 10] AS p90_arrival_delay
FROM routes
