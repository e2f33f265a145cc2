-- Punctuality in the week up to each day and in the week before.
-- uses: physical_flights
WITH pairs AS (
    SELECT operating_carrier, days.flight_date, days.flight_date - flight.flight_date AS age,
        (arrival_delay_minutes < 15)::INT AS on_time
    FROM (SELECT DISTINCT operating_carrier, flight_date FROM physical_flights) AS days
    JOIN physical_flights AS flight USING (operating_carrier)
    WHERE age BETWEEN 0 AND 13
)
SELECT operating_carrier, flight_date, count(*) FILTER (age < 7) AS flights_7d,
    count(on_time) FILTER (age < 7) AS known_delays_7d,
    avg(on_time) FILTER (age < 7) AS on_time_share_7d,
    avg(on_time) FILTER (age >= 7) AS previous_on_time_share
FROM pairs GROUP BY ALL
