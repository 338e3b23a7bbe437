-- The days stored more than once.
-- uses: finite_raw
SELECT symbol, trading_date, symbol || '-' || trading_date AS ohlcv_id, count(*) AS row_count,
       count(DISTINCT (open, high, low, close, volume, sector)) AS versions,
       min(close) AS min_close, max(close) AS max_close
FROM finite_raw
GROUP BY symbol, trading_date
HAVING count(*) > 1
