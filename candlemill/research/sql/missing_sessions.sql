-- Runs of sessions without a row.
-- uses: symbol_sessions
SELECT symbol, min(trading_date) AS gap_start, max(trading_date) AS gap_end,
       count(*) AS sessions_missed
FROM (
    SELECT *, session_no - row_number() OVER (PARTITION BY symbol ORDER BY trading_date) AS gap
    FROM symbol_sessions ANTI JOIN ohlcv_raw USING (symbol, trading_date)
)
GROUP BY symbol, gap
