-- Each carrier's three most often late services.
-- uses: physical_flights
WITH services AS (
    SELECT operating_carrier, operating_number, origin, destination, count(*) AS flights,
        count(*) FILTER (arrival_delay_minutes >= 15) AS late_flights,
        late_flights / flights AS late_share
    FROM physical_flights
    WHERE operating_carrier IS NOT NULL AND operating_number IS NOT NULL
        AND arrival_delay_minutes IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT operating_carrier, row_number() OVER (
        PARTITION BY operating_carrier
        ORDER BY late_share DESC, flights DESC, operating_number, origin, destination
    ) AS late_rank, * EXCLUDE (operating_carrier)
FROM services WHERE flights >= 5 AND late_flights >= 1
QUALIFY late_rank <= 3
