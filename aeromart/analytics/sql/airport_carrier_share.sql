-- Each carrier's share of an origin's departures.
-- uses: physical_flights
WITH shares AS (
    SELECT origin, operating_carrier, count(*) AS departures,
        count(*) / sum(count(*)) OVER (PARTITION BY origin) AS departure_share
    FROM physical_flights
    WHERE flight_status IS DISTINCT FROM 'cancelled' AND operating_carrier IS NOT NULL
    GROUP BY 1, 2
)
SELECT own.*, 1 + count(*) FILTER (rival.departures > own.departures) AS carrier_rank,
    sum(rival.departure_share ** 2) AS concentration
FROM shares AS own JOIN shares AS rival USING (origin)
GROUP BY ALL
