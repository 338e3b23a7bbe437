-- For each of the benchmark's days, the symbols whose history spans it and those that have it.
WITH lives AS (
    SELECT min(trading_date) AS first_date, max(trading_date) AS last_date
    FROM ohlcv_raw GROUP BY symbol
), sessions AS (
    SELECT trading_date, count(DISTINCT symbol) AS loaded_symbols
    FROM ohlcv_raw GROUP BY trading_date HAVING bool_or(symbol = 'BNCHMK')
)
SELECT trading_date, count(*) AS expected_symbols, loaded_symbols,
       loaded_symbols / count(*) AS loaded_share
FROM sessions JOIN lives ON trading_date BETWEEN first_date AND last_date
GROUP BY trading_date, loaded_symbols
