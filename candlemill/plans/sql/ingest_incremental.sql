-- The lines of the fetched days' files, old or newly landed, that the raw table lacks.
-- uses: parse_api_responses, listed, read_landed_files
WITH fetched AS (
    SELECT 'ticker=' || symbol || '/dt=' || trading_date || '.json' AS path,
           symbol, trading_date, open, high, low, close, volume, sector
    FROM parse_api_responses JOIN listed USING (symbol)
    WHERE run_mode = 'incremental'
    QUALIFY rank() OVER (PARTITION BY symbol, trading_date ORDER BY fetched_at, response_id) = 1
), lines AS (
    SELECT * FROM fetched ANTI JOIN landed_files USING (path)
    UNION ALL
    SELECT * EXCLUDE (line_no, layout) FROM read_landed_files SEMI JOIN fetched USING (path)
)
SELECT * EXCLUDE (path) FROM lines ANTI JOIN ohlcv_raw USING (symbol, trading_date)
