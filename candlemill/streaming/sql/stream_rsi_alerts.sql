-- The streamed bars after the stored history that enter an RSI zone.
-- uses: earliest_records
WITH continued AS (
    SELECT symbol, trading_date, open, high, low, close, volume, 'streamed' AS sector
    FROM earliest_records new
    WHERE trading_date > ALL (SELECT trading_date FROM ohlcv_raw WHERE symbol = new.symbol)
    UNION ALL FROM ohlcv_raw
)
SELECT symbol, trading_date,
       CASE WHEN rsi_14 > 70 AND previous_rsi <= 70 THEN 'overbought'
            WHEN rsi_14 < 30 AND previous_rsi >= 30 THEN 'oversold' END AS zone,
       rsi_14, previous_rsi
FROM (
    SELECT *, lag(rsi_14) OVER (PARTITION BY symbol ORDER BY trading_date) AS previous_rsi
    FROM facts_of(continued)
)
WHERE sector = 'streamed' AND zone IS NOT NULL
