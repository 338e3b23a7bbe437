-- The next run's request for each listed symbol.
-- uses: listed
SELECT symbol, CASE WHEN last_date IS NULL THEN 'backfill' ELSE 'incremental' END AS run_mode,
       CASE WHEN last_date IS NULL THEN run_date - 1825
            WHEN last_date < run_date - 5 THEN last_date + 1
            ELSE run_date - 5 END AS start_date,
       run_date + 1 AS end_date
FROM (
    SELECT symbol, (SELECT max(trading_date) + 1 FROM ohlcv_raw) AS run_date,
           (SELECT max(trading_date) FROM ohlcv_raw r WHERE r.symbol = listed.symbol) AS last_date
    FROM listed
)
