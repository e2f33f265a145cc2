-- The time that each flight adds to its aircraft's day beyond the flights that left before it.
-- uses: airborne_flights
WITH pieces AS (
    SELECT aircraft_icao24, day, greatest(up, day * 86400000000) AS since,
        least(down, (day + 1) * 86400000000) AS till,
        max(till) OVER (PARTITION BY aircraft_icao24, day ORDER BY since, raw_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM (
        SELECT *, unnest(generate_series(
            floor(up / 864e8)::BIGINT, ceil(down / 864e8)::BIGINT - 1)) AS day
        FROM airborne_flights WHERE aircraft_icao24 IS NOT NULL
    )
)
SELECT aircraft_icao24, DATE '1970-01-01' + day::INT AS utc_date, count(*) AS flights,
    sum(greatest(0, till - greatest(since, covered))) / 6e7 AS airborne_minutes
FROM pieces GROUP BY 1, 2
