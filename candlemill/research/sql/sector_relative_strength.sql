-- Each bar against its sector on the same day.
-- uses: indicator_mart
SELECT symbol, trading_date, sector, count(*) OVER peers AS group_size,
       daily_return - avg(daily_return) OVER peers AS excess_return,
       CASE WHEN stddev_samp(daily_return) OVER peers > 1e-9
            THEN excess_return / stddev_samp(daily_return) OVER peers END AS z_score,
       CASE WHEN rsi_14 IS NOT NULL
            THEN rank() OVER (peers ORDER BY round(rsi_14, 6) DESC NULLS LAST) END AS rsi_rank
FROM indicator_mart
WHERE daily_return IS NOT NULL
WINDOW peers AS (PARTITION BY sector, trading_date)
