-- The first fetch of every listed day that has no file yet.
-- uses: complete_records, listed
SELECT * FROM (
    SELECT 'ticker=' || symbol || '/dt=' || trading_date || '.json' AS path,
           symbol, trading_date, open, high, low, close, volume, sector
    FROM complete_records JOIN listed USING (symbol)
    QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY symbol, trading_date)
) ANTI JOIN landed_files USING (path)
