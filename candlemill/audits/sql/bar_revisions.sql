-- The days whose first and last record differ.
-- uses: complete_records, earliest_records, latest_records
SELECT symbol, trading_date, records, f.close AS first_close, l.close AS last_close,
       f.volume AS first_volume, l.volume AS last_volume,
       make_timestamp(epoch_us(f.fetched_at))::DATE <= trading_date AS fetched_in_progress
FROM earliest_records f
JOIN latest_records l USING (symbol, trading_date)
JOIN (SELECT symbol, trading_date, count(*) AS records FROM complete_records GROUP BY ALL)
    USING (symbol, trading_date)
WHERE (f.open, f.high, f.low, f.close, f.volume)
      IS DISTINCT FROM (l.open, l.high, l.low, l.close, l.volume)
