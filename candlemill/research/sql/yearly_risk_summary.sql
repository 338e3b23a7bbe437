-- Return, volatility and tail risk per symbol and year.
-- uses: daily_returns
SELECT symbol, year(trading_date)::INTEGER AS trading_year, count(*) AS observations,
       sum(log_return) AS total_log_return,
       stddev_samp(log_return) * sqrt(252) AS annual_volatility,
       -max(log_return) FILTER (in_tail) AS value_at_risk_95,
       -avg(log_return) FILTER (in_tail) AS expected_shortfall_95
FROM (
    SELECT *, row_number() OVER (years ORDER BY log_return) <= ceil(count(*) OVER years / 20)
              AS in_tail
    FROM daily_returns
    WHERE log_return IS NOT NULL
    WINDOW years AS (PARTITION BY symbol, year(trading_date))
)
GROUP BY ALL
