-- The non-blank lines of day and history files, with the reason for refusing them, if any.
WITH files AS (
    SELECT path, string_split(content, chr(10)) AS parts, CASE
        WHEN regexp_full_match(path, 'ticker=[^/]+/dt=\d{4}-\d\d-\d\d\.json') THEN 'day'
        WHEN regexp_full_match(path, 'ticker=[^/]+/full_history\.json') THEN 'history'
    END AS layout
    FROM landed_files
), lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS doc
    FROM (
        SELECT path, layout, unnest(parts) AS line,
               generate_subscripts(parts, 1)::INTEGER AS line_no
        FROM files
    )
    WHERE layout IS NOT NULL AND regexp_matches(line, '\S')
)
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN json_type(doc, ['$.symbol', '$.trading_date', '$.sector'])
         IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR'] THEN 'missing_required'
    WHEN NOT regexp_full_match(doc ->> '$.trading_date', '\d{4}-\d\d-\d\d')
         OR try_cast(doc ->> '$.trading_date' AS DATE) IS NULL THEN 'bad_date'
    WHEN list_has_any(json_type(doc, ['$.open', '$.high', '$.low', '$.close', '$.volume']),
                      ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'bad_number'
    WHEN json_type(doc, '$.volume') = 'DOUBLE' THEN 'bad_number'
    WHEN json_type(doc, '$.volume') = 'UBIGINT' AND try_cast(doc ->> '$.volume' AS BIGINT) IS NULL
         THEN 'bad_number'
END AS reason
FROM lines
