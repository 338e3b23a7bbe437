-- The four indicators at five window lengths.
-- uses: daily_returns, ema_rsi_by_length
SELECT symbol, trading_date, length AS window_bars,
       CASE WHEN ticker_row_num >= length THEN avg(close) OVER recent END AS sma,
       CASE WHEN ticker_row_num >= length
            THEN stddev_samp(daily_return) OVER recent END AS volatility,
       ema, rsi
FROM daily_returns JOIN ema_rsi_by_length USING (symbol, ticker_row_num)
WHERE length IN (5, 14, 20, 50, 200)
WINDOW recent AS (PARTITION BY symbol, length ORDER BY trading_date ROWS length - 1 PRECEDING)
