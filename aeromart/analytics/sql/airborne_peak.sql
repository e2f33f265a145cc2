-- The most flights that a carrier has in the air at any of its departures.
-- uses: airborne_flights
WITH departures AS (
    SELECT operating_carrier, leaving.raw_id, leaving.departure_actual, count(*) AS airborne
    FROM airborne_flights AS leaving JOIN airborne_flights AS other USING (operating_carrier)
    WHERE other.up <= leaving.up AND leaving.up < other.down
    GROUP BY ALL
)
SELECT operating_carrier, count(*) AS flights, max(airborne) AS peak_airborne,
    first(departure_actual ORDER BY airborne DESC, departure_actual) AS peak_at
FROM departures GROUP BY 1
