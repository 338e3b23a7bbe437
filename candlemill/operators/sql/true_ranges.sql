-- Each bar's range, stretched to the preceding close.
-- uses: daily_returns
SELECT symbol, trading_date, ticker_row_num,
       CASE WHEN high >= low
            THEN greatest(high, lag(close) OVER bars) - least(low, lag(close) OVER bars)
       END AS true_range
FROM daily_returns
WINDOW bars AS (PARTITION BY symbol ORDER BY trading_date)
