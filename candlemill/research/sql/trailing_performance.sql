-- Returns over calendar horizons and the 52-week range.
-- uses: stage_bars
WITH priced AS (SELECT symbol, trading_date, close FROM stage_bars WHERE close > 0)
SELECT b.symbol, b.trading_date,
       (b.close - w.close) / w.close AS return_7d,
       (b.close - m.close) / m.close AS return_30d,
       (b.close - y.close) / y.close AS return_365d,
       max(b.close) OVER (bars RANGE INTERVAL 364 DAYS PRECEDING) AS high_52w,
       min(b.close) OVER (bars RANGE INTERVAL 364 DAYS PRECEDING) AS low_52w,
       coalesce(b.close > max(b.close) OVER (
           bars RANGE INTERVAL 364 DAYS PRECEDING EXCLUDE CURRENT ROW), false) AS is_new_high
FROM priced b
ASOF LEFT JOIN priced w ON b.symbol = w.symbol AND b.trading_date - 7 >= w.trading_date
ASOF LEFT JOIN priced m ON b.symbol = m.symbol AND b.trading_date - 30 >= m.trading_date
ASOF LEFT JOIN priced y ON b.symbol = y.symbol AND b.trading_date - 365 >= y.trading_date
WINDOW bars AS (PARTITION BY b.symbol ORDER BY b.trading_date)
