-- The distinct raw rows with their number of copies.
SELECT *, count(*) AS copies FROM ohlcv_raw GROUP BY ALL
