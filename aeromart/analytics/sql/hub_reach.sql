-- The fewest legs from the busiest origin.
-- uses: physical_flights
WITH RECURSIVE routes AS (
    SELECT origin, destination, count(*) AS flights
    FROM physical_flights WHERE flight_status IS DISTINCT FROM 'cancelled' GROUP BY ALL
),
airports AS (SELECT origin AS airport_iata FROM routes UNION SELECT destination FROM routes),
hub AS (SELECT origin FROM routes GROUP BY 1 ORDER BY sum(flights) DESC, origin LIMIT 1),
walks (airport_iata, legs) AS (
    SELECT origin, 0::BIGINT FROM hub
    UNION
    SELECT destination, legs + 1 FROM walks JOIN routes ON origin = airport_iata
    WHERE legs < (SELECT count(*) FROM airports)
)
SELECT airport_iata, (SELECT origin FROM hub) AS hub_iata, min(legs) AS legs
FROM airports LEFT JOIN walks USING (airport_iata)
GROUP BY 1
