-- Each distinct page with its batch, counts and verdict.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM api_pages
)
SELECT *,
    strftime(fetched_at AT TIME ZONE 'UTC', 'batch_%Y%m%d_%H') AS batch_id,
    list_transform(['count', 'total', 'offset'], lambda key: if(
        json_type(page, '$.pagination.' || key) IN ('BIGINT', 'UBIGINT'),
        try_cast(page ->> ('$.pagination.' || key) AS BIGINT), NULL)) AS numbers,
    numbers[1] AS declared_count,
    if(json_type(page, '$.data') = 'ARRAY', json_array_length(page, '$.data')::BIGINT, NULL)
        AS actual_count,
    numbers[2] - numbers[3] - actual_count AS beyond,
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN actual_count IS NULL THEN 'no_data'
        WHEN NOT json_exists(page, '$.pagination.count') THEN 'no_count'
        WHEN declared_count = actual_count THEN 'ok'
        ELSE 'mismatch'
    END AS verdict,
    verdict IN ('ok', 'mismatch') AS is_good
FROM parsed
