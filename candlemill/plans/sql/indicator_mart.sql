-- Every bar with its returns and all indicators.
-- uses: daily_returns, rolling_indicators, ema_rsi_refresh
SELECT symbol, trading_date, sector, open, high, low, close, volume, daily_return, log_return,
       sma_20, sma_50, volatility_20d, ema_20, ema_50, rsi_14
FROM daily_returns
JOIN rolling_indicators USING (symbol, trading_date)
JOIN ema_rsi_refresh USING (symbol, trading_date)
