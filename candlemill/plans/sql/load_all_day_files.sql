-- The raw table plus every valid line of the day files.
-- uses: read_landed_files
SELECT * FROM ohlcv_raw
UNION ALL
SELECT * EXCLUDE (path, line_no, layout) FROM read_landed_files WHERE layout = 'day'
