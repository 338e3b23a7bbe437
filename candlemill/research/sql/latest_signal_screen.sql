-- The newest indicators of each listed symbol.
-- uses: indicator_mart
SELECT symbol, trading_date, sector, close, ema_20, ema_50, rsi_14, volatility_20d,
       CASE WHEN ema_20 - ema_50 > 1e-9 THEN 'up' WHEN ema_50 - ema_20 > 1e-9 THEN 'down'
            WHEN ema_20 - ema_50 IS NOT NULL THEN 'flat' END AS trend,
       CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold'
            WHEN rsi_14 IS NOT NULL THEN 'neutral' END AS rsi_zone
FROM indicator_mart SEMI JOIN tickers USING (symbol)
QUALIFY trading_date = max(trading_date) OVER (PARTITION BY symbol)
