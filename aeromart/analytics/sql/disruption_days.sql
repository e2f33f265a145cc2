-- Days with twice the disrupted share of the 28 days before.
-- uses: physical_flights
WITH days AS (
    SELECT origin, flight_date, count(*) AS flights,
        count(*) FILTER (flight_status = 'cancelled' OR departure_delay_minutes >= 15) AS disrupted
    FROM physical_flights GROUP BY ALL
)
SELECT today.*, sum(earlier.flights)::BIGINT AS baseline_flights,
    sum(earlier.disrupted)::BIGINT AS baseline_disrupted
FROM days AS today JOIN days AS earlier
    ON earlier.origin = today.origin AND today.flight_date - earlier.flight_date BETWEEN 1 AND 28
WHERE today.disrupted >= 3
GROUP BY 1, 2, 3, 4
HAVING today.disrupted * baseline_flights >= 2 * baseline_disrupted * today.flights
