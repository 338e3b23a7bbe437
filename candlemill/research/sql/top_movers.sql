-- The ten largest gains and losses per day.
-- uses: daily_returns
SELECT trading_date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY trading_date, daily_return > 0
                           ORDER BY round(abs(daily_return), 10) DESC, symbol))::INTEGER AS place,
       symbol, sector, daily_return
FROM daily_returns
WHERE daily_return <> 0
QUALIFY place <= 10
