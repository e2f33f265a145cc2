-- The most often named IANA zone of each airport.
-- uses: airport_candidates
WITH zones AS (
    SELECT airport_iata, sum(mentions)::BIGINT AS named, if(timezone IN (
        SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%'
    ), timezone, NULL) AS usable
    FROM airport_candidates GROUP BY airport_iata, timezone
)
SELECT airport_iata, any_value(usable ORDER BY named DESC, usable) AS timezone,
    coalesce(max(named) FILTER (usable IS NOT NULL), 0) AS votes, count(usable) AS usable_zones,
    sum(named)::BIGINT AS mentions
FROM zones GROUP BY 1
