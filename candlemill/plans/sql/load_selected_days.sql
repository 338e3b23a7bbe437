-- The lines of the requested day files that the raw table lacks.
-- uses: read_landed_files
SELECT * EXCLUDE (path, line_no, layout)
FROM read_landed_files ANTI JOIN ohlcv_raw USING (symbol, trading_date)
WHERE path IN (SELECT 'ticker=' || symbol || '/dt=' || trading_date || '.json' FROM fetched_bars)
