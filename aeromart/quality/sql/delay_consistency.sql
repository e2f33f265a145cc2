-- Reported delays against the difference of the times.
-- uses: physical_flights
WITH gaps AS (
    SELECT operating_carrier, 'departure' AS side, abs(departure_delay_minutes
        - (epoch_us(departure_actual) - epoch_us(departure_scheduled)) / 6e7) AS gap
    FROM physical_flights
    UNION ALL
    SELECT operating_carrier, 'arrival', abs(arrival_delay_minutes
        - (epoch_us(arrival_actual) - epoch_us(arrival_scheduled)) / 6e7)
    FROM physical_flights
)
SELECT operating_carrier, side, count(*) AS compared, count(*) FILTER (gap > 1) AS mismatched,
    avg(gap) AS mean_gap_minutes, max(gap) AS max_gap_minutes
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
