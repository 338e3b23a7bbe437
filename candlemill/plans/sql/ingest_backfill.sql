-- The fetched histories that have no day in common with the raw table.
-- uses: fetched_histories
SELECT * FROM fetched_histories
WHERE symbol NOT IN (
    SELECT symbol FROM fetched_histories SEMI JOIN ohlcv_raw USING (symbol, trading_date)
)
