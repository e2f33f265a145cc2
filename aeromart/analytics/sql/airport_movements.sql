-- The departure and the arrival of each flight that was not cancelled.
-- uses: physical_flights
SELECT flight_date, unnest([origin, destination]) AS airport_iata,
    unnest([departure_scheduled, arrival_scheduled]) AS scheduled, unnest([true, false]) AS departs
FROM physical_flights WHERE flight_status IS DISTINCT FROM 'cancelled'
