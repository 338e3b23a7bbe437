-- The distinct responses with their status, message and entries.
SELECT * EXCLUDE (body, doc),
       doc ->> '$.status' AS status,
       doc ->> '$.message' AS message,
       CASE WHEN json_type(doc, '$.values') = 'ARRAY'
            THEN json_extract(doc, '$.values[*]') END AS entries,
       coalesce(http_status = 200 AND json_type(doc) = 'OBJECT', false)
           AND status IS DISTINCT FROM 'error' AS usable
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
    FROM (SELECT DISTINCT * FROM api_responses)
)
