-- The lines of all day files that the raw table lacks.
-- uses: read_landed_files
SELECT * EXCLUDE (path, line_no, layout)
FROM read_landed_files ANTI JOIN ohlcv_raw USING (symbol, trading_date)
WHERE layout = 'day'
