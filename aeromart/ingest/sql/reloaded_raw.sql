-- The raw table after each batch is replaced by its last good page.
-- uses: inspected_pages, unpacked_records
WITH winners AS (
    SELECT page_id, source_name, batch_id
    FROM inspected_pages
    WHERE is_good
    QUALIFY row_number() OVER (
        PARTITION BY source_name, batch_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT * FROM flights_raw ANTI JOIN winners USING (source_name, batch_id)
UNION ALL BY NAME
SELECT * EXCLUDE (page_id, record_index) FROM unpacked_records SEMI JOIN winners USING (page_id)
