-- By brute force, the correlation of any two symbols of a sector that can be compared.
-- uses: daily_returns
WITH known AS (
    SELECT symbol, trading_date, log_return,
           arg_max(sector, trading_date) OVER (PARTITION BY symbol) AS sector
    FROM daily_returns
    QUALIFY log_return IS NOT NULL
)
SELECT a.symbol, b.symbol AS peer, count(*) AS shared_days,
       corr(a.log_return, b.log_return) AS correlation
FROM known a JOIN known b USING (sector, trading_date)
WHERE a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 60
   AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
