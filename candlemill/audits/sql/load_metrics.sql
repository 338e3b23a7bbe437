-- What an incremental load of the fetched bars would do.
-- uses: complete_records
WITH first_fetches AS (
    SELECT symbol, trading_date, EXISTS (
        FROM ohlcv_raw r WHERE r.symbol = c.symbol AND r.trading_date = c.trading_date) AS held
    FROM complete_records c
    QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY symbol, trading_date)
), loads AS (
    SELECT symbol, count(DISTINCT trading_date) AS requested_dates,
           count(DISTINCT trading_date) FILTER (held) AS skipped_dates,
           count(DISTINCT trading_date) FILTER (NOT held) AS new_dates,
           count(*) FILTER (NOT held) AS rows_loaded
    FROM first_fetches
    GROUP BY symbol
)
SELECT *,
       rows_loaded + (SELECT count(*) FROM ohlcv_raw r WHERE r.symbol = loads.symbol)
           AS symbol_rows_after,
       (sum(rows_loaded) OVER ())::BIGINT + (SELECT count(*) FROM ohlcv_raw) AS table_rows_after
FROM loads
