-- The lines of the history files that have no day in common with the raw table.
-- uses: read_landed_files
SELECT * EXCLUDE (path, line_no, layout)
FROM read_landed_files
WHERE layout = 'history' AND path NOT IN (
    SELECT path FROM read_landed_files SEMI JOIN ohlcv_raw USING (symbol, trading_date)
)
