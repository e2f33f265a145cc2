-- Cancellations, diversions and punctuality per carrier.
-- uses: physical_flights
SELECT operating_carrier, count(*) AS flights,
    count(*) FILTER (flight_status = 'cancelled') / flights AS cancelled_share,
    count(*) FILTER (flight_status = 'diverted') / flights AS diverted_share,
    count(arrival_delay_minutes) AS known_delays, avg(arrival_delay_minutes) AS mean_arrival_delay,
    avg((arrival_delay_minutes < 15)::INT) AS on_time_share
FROM physical_flights GROUP BY 1
