-- Traded value at four grains.
-- uses: stage_bars
SELECT grain, sector, period, count(*) AS bars, count(DISTINCT symbol) AS symbols,
       sum(traded) AS turnover
FROM (
    SELECT symbol, close * volume AS traded,
           unnest(['month', 'year', 'sector', 'total']) AS grain,
           unnest([sector, sector, sector, '']) AS sector,
           unnest([strftime(trading_date, '%Y-%m'), strftime(trading_date, '%Y'), '', '']) AS period
    FROM stage_bars
    WHERE close > 0 AND volume > 0
)
GROUP BY ALL
