-- Departure delays per weekday and UTC hour.
-- uses: physical_flights, calendar_days
SELECT day_of_week_number, hour(departure_scheduled AT TIME ZONE 'UTC') AS scheduled_hour,
    count(*) AS flights, count(departure_delay_minutes) AS known_delays,
    avg(departure_delay_minutes) AS mean_departure_delay,
    max(departure_delay_minutes) AS max_departure_delay
FROM physical_flights LEFT JOIN calendar_days ON full_date = flight_date
GROUP BY ALL
