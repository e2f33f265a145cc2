-- Every connecting pair of flights, counted by outcome.
-- uses: physical_flights
WITH pairs AS (
    SELECT inbound.destination AS airport_iata, operating_carrier,
        coalesce('cancelled' IN (inbound.flight_status, outbound.flight_status), false) AS lost,
        (epoch_us(outbound.departure_actual) - epoch_us(inbound.arrival_actual)) / 6e7 AS transfer
    FROM physical_flights AS inbound JOIN physical_flights AS outbound USING (operating_carrier)
    WHERE outbound.origin = inbound.destination AND outbound.destination <> inbound.origin
        AND (epoch_us(outbound.departure_scheduled) - epoch_us(inbound.arrival_scheduled)) / 6e7
            BETWEEN 45 AND 180
)
SELECT airport_iata, operating_carrier, count(*) AS connections,
    count(*) FILTER (lost) AS cancelled,
    count(*) FILTER (NOT lost AND transfer IS NULL) AS undecided,
    count(*) FILTER (NOT lost AND transfer < 45) AS missed
FROM pairs GROUP BY ALL
