-- Every path and JSON type in the records.
WITH RECURSIVE nodes (raw_id, ingestion_timestamp, field_path, node) AS (
    SELECT raw_id, ingestion_timestamp, NULL::VARCHAR, try_cast(raw_payload AS JSON)
    FROM flights_raw
    UNION ALL
    SELECT raw_id, ingestion_timestamp, concat_ws('.', field_path, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS member
        FROM nodes WHERE json_type(node) = 'OBJECT'
    )
)
SELECT field_path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(DISTINCT raw_id) AS listings, min(ingestion_timestamp) AS first_seen,
    max(ingestion_timestamp) AS last_seen
FROM nodes WHERE field_path IS NOT NULL GROUP BY ALL
