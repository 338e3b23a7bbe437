-- Per symbol, what one uninterrupted incremental run leaves in the raw and the fact table.
-- uses: ingest_incremental, daily_run_incremental
WITH grown AS (
    SELECT symbol, count(*) AS raw_rows, count(*) FILTER (appended) AS appended_rows
    FROM (
        SELECT symbol, false AS appended FROM ohlcv_raw
        UNION ALL SELECT symbol, true FROM ingest_incremental
    )
    GROUP BY symbol
)
SELECT symbol, raw_rows, appended_rows, count(*) OVER own AS fact_rows,
       trading_date AS last_date, close, ema_20, rsi_14
FROM grown JOIN daily_run_incremental USING (symbol)
WINDOW own AS (PARTITION BY symbol)
QUALIFY trading_date = max(trading_date) OVER own
