-- Listings that break a rule.
-- uses: stg_flights
SELECT raw_id, batch_id, concat_ws(',',
    if(flight_date IS NULL, 'missing_date', NULL),
    if(departure_airport_iata IS NULL, 'missing_origin', NULL),
    if(arrival_airport_iata IS NULL, 'missing_destination', NULL),
    if(flight_status NOT IN ('scheduled', 'active', 'landed', 'cancelled', 'incident', 'diverted'),
        'bad_status', NULL),
    if(arrival_scheduled < departure_scheduled, 'arrival_before_departure', NULL)) AS reasons
FROM stg_flights WHERE reasons <> ''
