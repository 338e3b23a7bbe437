-- The files written at least 365 days before the newest one.
-- uses: read_landed_files
WITH aged AS (
    SELECT path, ((max(epoch_us(written_at)) OVER () - epoch_us(written_at))
                  // 86400000000)::INTEGER AS age_days
    FROM landed_files
), unloaded AS (
    SELECT path FROM read_landed_files ANTI JOIN ohlcv_raw USING (symbol, trading_date)
)
SELECT path, age_days,
       (SELECT count(*) FROM read_landed_files r WHERE r.path = aged.path) AS valid_lines,
       (SELECT count(*) FROM unloaded u WHERE u.path = aged.path) AS unloaded_lines
FROM aged
WHERE age_days >= 365
