-- The standard exponential averages and RSI of every bar.
-- uses: daily_returns, ema_rsi_by_length
SELECT symbol, trading_date,
       max(ema) FILTER (length = 20) AS ema_20,
       max(ema) FILTER (length = 50) AS ema_50,
       max(rsi) FILTER (length = 14) AS rsi_14
FROM daily_returns JOIN ema_rsi_by_length USING (symbol, ticker_row_num)
GROUP BY ALL
