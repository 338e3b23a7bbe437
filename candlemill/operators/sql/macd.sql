-- MACD. The line has no gaps once it starts, so its average is a plain weighted sum in which the
-- first value stands for all that came before it. Values 200 bars back weigh less than 1e-19.
-- uses: daily_returns, ema_rsi_by_length
WITH lines AS (
    SELECT symbol, trading_date, ticker_row_num,
           max(ema) FILTER (length = 12) - max(ema) FILTER (length = 26) AS macd_line
    FROM daily_returns JOIN ema_rsi_by_length USING (symbol, ticker_row_num)
    GROUP BY ALL
), recent AS (
    SELECT *, list(macd_line) FILTER (macd_line IS NOT NULL) OVER (
                  PARTITION BY symbol ORDER BY trading_date ROWS 200 PRECEDING) AS past
    FROM lines
)
SELECT symbol, trading_date, macd_line,
       CASE WHEN ticker_row_num >= 34 THEN list_sum(list_transform(
           past, lambda x, i: x * pow(0.8, len(past) - i) * CASE WHEN i = 1 THEN 1 ELSE 0.2 END
       )) END AS signal_line,
       macd_line - signal_line AS histogram
FROM recent
