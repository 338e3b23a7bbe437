-- Weekly and monthly bars.
-- uses: stage_bars
WITH rolled AS (
    SELECT symbol, period, date_trunc(period, trading_date)::DATE AS period_start,
           first(open ORDER BY trading_date) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low,
           last(close ORDER BY trading_date) FILTER (close IS NOT NULL) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM stage_bars)
    GROUP BY ALL
)
SELECT *, (close - lag(close) OVER periods) / nullif(lag(close) OVER periods, 0) AS period_return
FROM rolled
WINDOW periods AS (PARTITION BY symbol, period ORDER BY period_start)
