-- The first fetched version of every listed bar.
-- uses: parse_api_responses, listed
SELECT symbol, trading_date, open, high, low, close, volume, sector, response_id
FROM parse_api_responses JOIN listed USING (symbol)
QUALIFY row_number() OVER (
    PARTITION BY symbol, trading_date ORDER BY fetched_at, response_id, entry_no) = 1
