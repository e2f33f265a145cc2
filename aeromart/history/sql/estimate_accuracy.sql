-- The error of arrival estimates by lead time.
-- uses: snapshots
WITH landings AS (
    SELECT DISTINCT ON (flight_key) flight_key, epoch_us(arrival_actual) AS landing
    FROM snapshots WHERE arrival_actual IS NOT NULL
    ORDER BY ingestion_timestamp DESC, raw_id
)
SELECT (landing - epoch_us(ingestion_timestamp)) // 3600000000 AS lead_hours, count(*) AS estimates,
    avg((epoch_us(arrival_estimated) - landing) / 6e7) AS mean_error_minutes,
    avg(abs(epoch_us(arrival_estimated) - landing) / 6e7) AS mean_abs_error_minutes
FROM snapshots JOIN landings USING (flight_key)
WHERE arrival_estimated IS NOT NULL AND epoch_us(ingestion_timestamp) < landing
GROUP BY 1
