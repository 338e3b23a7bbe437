-- Weekly bars from each day's latest record.
-- uses: latest_records
SELECT symbol, date_trunc('week', trading_date)::DATE AS week_start,
       arg_min(open, trading_date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trading_date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM latest_records
GROUP BY ALL
