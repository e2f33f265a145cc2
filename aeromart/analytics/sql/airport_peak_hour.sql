-- The busiest hour that starts at a movement.
-- uses: airport_movements
WITH periods AS (
    SELECT airport_iata, starts.scheduled AS peak_start,
        epoch_us(other.scheduled) - epoch_us(starts.scheduled) BETWEEN 0 AND 3599999999 AS inside,
        departs
    FROM (SELECT DISTINCT airport_iata, scheduled FROM airport_movements) AS starts
    JOIN airport_movements AS other USING (airport_iata)
    WHERE inside IS NOT NULL
)
SELECT DISTINCT ON (airport_iata) airport_iata, peak_start,
    count(*) FILTER (inside) AS peak_movements,
    count(*) FILTER (inside AND departs) AS peak_departures, count(*) AS movements
FROM periods GROUP BY 1, 2
ORDER BY peak_movements DESC, peak_start
