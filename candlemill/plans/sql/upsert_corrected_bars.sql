-- The staged bars with each listed day's latest record merged in.
-- uses: stage_bars, latest_records, listed
WITH fresh AS (SELECT * FROM latest_records JOIN listed USING (symbol))
SELECT symbol, trading_date, f.open, f.high, f.low, f.close, f.volume,
       coalesce(s.sector, f.sector) AS sector,
       CASE WHEN s.sector IS NULL THEN 'inserted'
            WHEN (f.open, f.high, f.low, f.close, f.volume)
                 IS DISTINCT FROM (s.open, s.high, s.low, s.close, s.volume) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM fresh f LEFT JOIN stage_bars s USING (symbol, trading_date)
UNION ALL
SELECT * EXCLUDE (ohlcv_id), 'unchanged'
FROM stage_bars ANTI JOIN fresh USING (symbol, trading_date)
