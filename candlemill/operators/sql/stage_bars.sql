-- The smallest version of each symbol and day.
-- uses: finite_raw
SELECT symbol || '-' || strftime(trading_date, '%Y-%m-%d') AS ohlcv_id, *
FROM finite_raw
QUALIFY row_number() OVER (
    PARTITION BY symbol, trading_date
    ORDER BY open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
             volume NULLS FIRST, sector
) = 1
