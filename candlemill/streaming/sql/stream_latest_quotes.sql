-- Each symbol's newest bar against the one before.
-- uses: latest_records
SELECT symbol, trading_date, record_id, close, volume,
       lag(trading_date) OVER days AS previous_date, lag(close) OVER days AS previous_close,
       (close - previous_close) / nullif(previous_close, 0) AS daily_return
FROM latest_records
WINDOW days AS (PARTITION BY symbol ORDER BY trading_date)
QUALIFY lead(trading_date) OVER days IS NULL
