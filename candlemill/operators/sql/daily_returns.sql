-- Staged bars with their returns and their number within the symbol.
-- uses: stage_bars
SELECT * EXCLUDE (earlier, ticker_row_num),
       (close - earlier) / earlier AS daily_return,
       CASE WHEN close / earlier > 0 THEN ln(close / earlier) END AS log_return,
       ticker_row_num
FROM (
    SELECT *, nullif(lag(close) OVER bars, 0) AS earlier, row_number() OVER bars AS ticker_row_num
    FROM stage_bars
    WINDOW bars AS (PARTITION BY symbol ORDER BY trading_date)
)
