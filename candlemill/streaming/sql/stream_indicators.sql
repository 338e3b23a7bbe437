-- The indicators from each symbol's first streamed day on, with the latest records in place.
-- uses: latest_records
WITH corrected AS (
    SELECT symbol, trading_date, open, high, low, close, volume, '' AS sector FROM latest_records
    UNION ALL FROM ohlcv_raw ANTI JOIN latest_records USING (symbol, trading_date)
)
SELECT * EXCLUDE (sector, open, high, low, volume)
FROM facts_of(corrected) facts
WHERE trading_date >= (SELECT min(trading_date) FROM latest_records WHERE symbol = facts.symbol)
