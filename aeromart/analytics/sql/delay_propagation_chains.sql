-- Late turnarounds followed from the first of each chain.
-- uses: aircraft_turnarounds
WITH RECURSIVE links AS (
    SELECT * FROM aircraft_turnarounds
    WHERE inbound_delay_minutes >= 15 AND outbound_delay_minutes >= 15
),
chains AS (
    SELECT inbound_raw_id AS root_raw_id, aircraft_icao24, airport_iata AS first_airport,
        outbound_raw_id AS last_raw_id, 1::BIGINT AS knock_on_flights,
        outbound_delay_minutes AS knock_on_minutes
    FROM links WHERE inbound_raw_id NOT IN (SELECT outbound_raw_id FROM links)
    UNION ALL
    SELECT root_raw_id, chains.aircraft_icao24, first_airport, outbound_raw_id,
        knock_on_flights + 1, knock_on_minutes + outbound_delay_minutes
    FROM chains JOIN links ON inbound_raw_id = last_raw_id
)
SELECT DISTINCT ON (root_raw_id) * FROM chains ORDER BY knock_on_flights DESC
