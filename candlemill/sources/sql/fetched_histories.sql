-- The bars of each listed symbol's latest backfill response that gave any.
-- uses: parse_api_responses, listed
SELECT symbol, trading_date, open, high, low, close, volume, sector
FROM parse_api_responses JOIN listed USING (symbol)
WHERE run_mode = 'backfill'
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
