-- The first complete record of each symbol and day.
-- uses: complete_records
SELECT * FROM complete_records
QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY fetched_at, record_id) = 1
