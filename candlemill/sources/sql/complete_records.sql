-- The distinct fetched records with a real open and close.
SELECT DISTINCT record_id, fetched_at, symbol, trading_date, open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       close, volume
FROM fetched_bars
WHERE isfinite(open) AND isfinite(close)
