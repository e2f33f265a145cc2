-- Movements per airport and day.
-- uses: airport_movements
SELECT airport_iata, flight_date, count(*) FILTER (departs) AS departures,
    count(*) FILTER (NOT departs) AS arrivals, count(*) AS movements
FROM airport_movements GROUP BY ALL
