-- The bars on which the two moving averages changed sides.
-- uses: rolling_indicators
SELECT *, lag(trading_date) OVER (PARTITION BY symbol ORDER BY trading_date) AS previous_cross_date
FROM (
    SELECT symbol, trading_date, CASE WHEN sma_20 > sma_50 THEN 'up' ELSE 'down' END AS direction,
           sma_20, sma_50
    FROM rolling_indicators
    WHERE abs(sma_20 - sma_50) > 1e-9
    QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY trading_date)
)
