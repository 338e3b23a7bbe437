-- The fetched days that the raw table holds.
SELECT *, strftime(trading_date, '%Y-%m-%d') AS date_text
FROM (
    SELECT symbol, trading_date FROM fetched_bars
    INTERSECT
    SELECT symbol, trading_date FROM ohlcv_raw
)
