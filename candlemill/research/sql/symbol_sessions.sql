-- For each symbol, the benchmark's numbered days from the symbol's first to its last bar.
-- uses: daily_returns
SELECT life.symbol, session.trading_date, session.ticker_row_num AS session_no
FROM (
    SELECT symbol, min(trading_date) AS first_date, max(trading_date) AS last_date
    FROM ohlcv_raw
    GROUP BY symbol
) life
JOIN daily_returns session
  ON session.symbol = 'BNCHMK' AND session.trading_date BETWEEN first_date AND last_date
