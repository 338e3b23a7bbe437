-- Runs of overbought and of oversold bars.
-- uses: indicator_mart
WITH zoned AS (
    SELECT *, CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END AS zone
    FROM indicator_mart
), runs AS (
    SELECT *, trading_date = max(trading_date) OVER (PARTITION BY symbol) AS is_last,
           row_number() OVER (PARTITION BY symbol ORDER BY trading_date)
           - row_number() OVER (PARTITION BY symbol, zone ORDER BY trading_date) AS episode
    FROM zoned
)
SELECT symbol, min(trading_date) AS start_date, max(trading_date) AS end_date, zone,
       count(*) AS bars,
       CASE zone WHEN 'overbought' THEN max(rsi_14) ELSE min(rsi_14) END AS extreme_rsi,
       bool_or(is_last) AS ongoing
FROM runs
WHERE zone IS NOT NULL
GROUP BY symbol, zone, episode
