-- Consecutive flights of an aircraft that meet at one airport within six hours.
-- uses: physical_flights
WITH legs AS (
    SELECT *, upper(aircraft_icao24) AS airframe,
        row_number() OVER (PARTITION BY airframe ORDER BY departure_actual, raw_id) AS turn
    FROM physical_flights WHERE airframe IS NOT NULL AND departure_actual IS NOT NULL
)
SELECT outbound.raw_id AS outbound_raw_id, inbound.raw_id AS inbound_raw_id,
    airframe AS aircraft_icao24, outbound.origin AS airport_iata,
    (epoch_us(outbound.departure_actual) - epoch_us(inbound.arrival_actual)) / 6e7
        AS ground_minutes,
    (epoch_us(outbound.departure_scheduled) - epoch_us(inbound.arrival_scheduled)) / 6e7
        AS scheduled_ground_minutes,
    inbound.arrival_delay_minutes AS inbound_delay_minutes,
    outbound.departure_delay_minutes AS outbound_delay_minutes
FROM legs AS inbound JOIN legs AS outbound USING (airframe)
WHERE outbound.turn = inbound.turn + 1 AND outbound.origin = inbound.destination
    AND ground_minutes BETWEEN 0 AND 360
