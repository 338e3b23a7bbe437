-- An equal-weight index per sector.
-- uses: daily_returns
SELECT sector, trading_date, count(*) AS members, avg(log_return) AS mean_log_return,
       stddev_samp(log_return) AS dispersion,
       100 * exp(sum(avg(log_return)) OVER (PARTITION BY sector ORDER BY trading_date))
           AS index_level
FROM daily_returns
WHERE log_return IS NOT NULL
GROUP BY sector, trading_date
