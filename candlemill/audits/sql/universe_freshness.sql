-- The ticker list against the raw table.
-- uses: listed
SELECT symbol, sector, last_date, (max(last_date) OVER () - last_date)::INTEGER AS days_behind,
       CASE WHEN sector IS NULL THEN 'unlisted' WHEN last_date IS NULL THEN 'never_loaded'
            WHEN days_behind > 5 THEN 'stale' ELSE 'fresh' END AS status
FROM listed
FULL JOIN (SELECT symbol, max(trading_date) AS last_date FROM ohlcv_raw GROUP BY ALL) USING (symbol)
