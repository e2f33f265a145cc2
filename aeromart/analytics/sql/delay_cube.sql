-- Totals for every subset of season, carrier and origin.
-- uses: physical_flights, calendar_days
SELECT grouping(season, operating_carrier, origin) AS grouping_level, season, operating_carrier,
    origin, count(*) AS flights, count(*) FILTER (flight_status = 'cancelled') AS cancelled,
    count(DISTINCT destination) AS destinations,
    avg(departure_delay_minutes) AS mean_departure_delay
FROM physical_flights LEFT JOIN calendar_days ON full_date = flight_date
GROUP BY CUBE (season, operating_carrier, origin)
HAVING flights > 0
