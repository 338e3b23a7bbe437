-- Beta and correlation against the benchmark over 60 shared returns.
-- uses: daily_returns
SELECT s.symbol, trading_date,
       CASE WHEN min(b.log_return) OVER recent < max(b.log_return) OVER recent
            THEN regr_slope(s.log_return, b.log_return) OVER recent END AS beta,
       CASE WHEN beta IS NOT NULL AND min(s.log_return) OVER recent < max(s.log_return) OVER recent
            THEN corr(s.log_return, b.log_return) OVER recent END AS correlation
FROM daily_returns s JOIN daily_returns b USING (trading_date)
WHERE b.symbol = 'BNCHMK' AND s.symbol <> 'BNCHMK' AND s.log_return + b.log_return IS NOT NULL
WINDOW recent AS (PARTITION BY s.symbol ORDER BY trading_date ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60
