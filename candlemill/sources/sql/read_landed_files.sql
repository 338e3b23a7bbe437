-- The valid landed lines as typed bars.
-- uses: judged_lines
SELECT path, line_no, layout, doc ->> '$.symbol' AS symbol,
       try_cast(doc ->> '$.trading_date' AS DATE) AS trading_date,
       prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
       try_cast(doc ->> '$.volume' AS BIGINT) AS volume, doc ->> '$.sector' AS sector
FROM (
    SELECT *, list_transform(try_cast(doc ->> ['$.open', '$.high', '$.low', '$.close'] AS DOUBLE[]),
                             lambda price: CASE WHEN isfinite(price) THEN price END) AS prices
    FROM judged_lines
    WHERE reason IS NULL
)
