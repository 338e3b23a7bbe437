-- The raw rows of the five years up to the latest date, with the last five days marked.
SELECT *, trading_date >= (SELECT max(trading_date) FROM ohlcv_raw) - 5 AS in_lookback
FROM ohlcv_raw
WHERE trading_date >= (SELECT max(trading_date) FROM ohlcv_raw) - 1825
