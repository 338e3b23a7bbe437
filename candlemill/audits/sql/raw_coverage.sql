-- Rows and dates per symbol, with the table's totals.
-- uses: finite_raw
SELECT symbol, count(*) AS raw_rows, count(DISTINCT trading_date) AS bars,
       min(trading_date) AS first_date, max(trading_date) AS last_date,
       count(*) - count(close) AS rows_without_close,
       (sum(count(*)) OVER ())::BIGINT AS total_rows, count(*) OVER () AS total_symbols
FROM finite_raw
GROUP BY symbol
