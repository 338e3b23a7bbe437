-- Every entry of the usable responses with its verdict.
-- uses: opened_responses
WITH texts AS (
    SELECT response_id, entry_no::INTEGER AS entry_no, symbol,
           entry ->> '$.datetime' AS day, entry ->> '$.volume' AS shares,
           entry ->> ['$.open', '$.high', '$.low', '$.close'] AS prices
    FROM (
        SELECT response_id, symbol, unnest(entries) AS entry,
               generate_subscripts(entries, 1) AS entry_no
        FROM opened_responses
        WHERE usable
    )
), judged AS (
    SELECT *, CASE
        WHEN coalesce(prices[1], 'NaN') = 'NaN' OR coalesce(prices[4], 'NaN') = 'NaN'
            THEN 'incomplete'
        WHEN NOT regexp_full_match(day, '\d{4}-\d\d-\d\d') OR try_cast(day AS DATE) IS NULL
            THEN 'bad_date'
        WHEN len(list_filter(prices, lambda p: regexp_full_match(p, '-?\d+(\.\d+)?'))) < 4
            THEN 'bad_price'
        WHEN NOT regexp_full_match(shares, '-?\d+') OR try_cast(shares AS BIGINT) IS NULL
            THEN 'bad_volume'
        ELSE 'ok' END AS verdict,
        CASE WHEN verdict = 'ok' THEN prices::DECIMAL(30, 4)[]::VARCHAR[]::DOUBLE[] END AS typed
    FROM texts
)
SELECT response_id, entry_no, symbol, verdict,
       CASE WHEN verdict = 'ok' THEN day::DATE END AS trading_date,
       typed[1] AS open, typed[2] AS high, typed[3] AS low, typed[4] AS close,
       CASE WHEN verdict = 'ok' THEN shares::BIGINT END AS volume
FROM judged
