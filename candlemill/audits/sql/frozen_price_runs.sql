-- Runs of at least five consecutive bars with the same close.
-- uses: daily_returns
SELECT symbol, min(trading_date) AS first_date, max(trading_date) AS last_date, close,
       count(*) AS bars, count(*) FILTER (volume > 0) AS bars_with_volume
FROM (
    SELECT *, ticker_row_num
              - row_number() OVER (PARTITION BY symbol, close ORDER BY trading_date) AS run
    FROM daily_returns
    WHERE close IS NOT NULL
)
GROUP BY symbol, close, run
HAVING count(*) >= 5
