-- Bands two deviations around the 20-bar average.
-- uses: daily_returns
SELECT symbol, trading_date, middle,
       middle + 2 * deviation AS upper_band,
       middle - 2 * deviation AS lower_band,
       CASE WHEN varies THEN (close - lower_band) / (upper_band - lower_band) END AS percent_b
FROM (
    SELECT *, CASE WHEN ticker_row_num >= 20 THEN avg(close) OVER recent END AS middle,
           stddev_pop(close) OVER recent AS deviation,
           min(close) OVER recent < max(close) OVER recent AS varies
    FROM daily_returns
    WINDOW recent AS (PARTITION BY symbol ORDER BY trading_date ROWS 19 PRECEDING)
)
