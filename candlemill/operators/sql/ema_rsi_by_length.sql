-- EMA and RSI per bar and length, null before the symbol has that many bars.
-- uses: smoothed
SELECT symbol, ticker_row_num, length,
       CASE WHEN ticker_row_num >= length THEN average END AS ema,
       CASE WHEN ticker_row_num < length THEN NULL
            WHEN loss = 0 THEN 100
            ELSE 100 * gain / (gain + loss) END AS rsi
FROM (
    SELECT symbol, ticker_row_num, length,
           max(y) FILTER (measure = 'close') AS average,
           max(y) FILTER (measure = 'gain') AS gain,
           max(y) FILTER (measure = 'loss') AS loss
    FROM smoothed
    GROUP BY ALL
)
