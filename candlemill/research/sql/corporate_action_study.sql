-- Mean returns beyond each event's market line, from ten bars before it to ten after.
-- uses: total_log_returns
WITH observed AS (
    SELECT s.*, b.log_return AS market, count(*) OVER (PARTITION BY s.symbol) AS total,
           row_number() OVER (PARTITION BY s.symbol ORDER BY trading_date) AS n
    FROM total_log_returns s JOIN total_log_returns b USING (trading_date)
    WHERE b.symbol = 'BNCHMK' AND s.symbol != 'BNCHMK'
), events AS (
    SELECT symbol, n, kind
    FROM observed, unnest([if(recorded_factor > 1 + 1e-9, 'split', NULL),
                           if(recorded_factor < 1 - 1e-9, 'reverse_split', NULL),
                           if(dividend > 0, 'dividend', NULL)]) AS kinds(kind)
    WHERE kind IS NOT NULL AND n > 130 AND n + 10 <= total
), lines AS (
    SELECT e.symbol, e.n, kind, regr_slope(log_return, market) AS slope,
           regr_intercept(log_return, market) AS intercept
    FROM events e JOIN observed o ON o.symbol = e.symbol AND e.n - o.n BETWEEN 11 AND 130
    GROUP BY ALL HAVING min(market) < max(market)
)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY kind ORDER BY offset_bars) AS cumulative_abnormal
FROM (
    SELECT kind, (o.n - l.n)::INTEGER AS offset_bars, count(*) AS events,
           avg(log_return - intercept - slope * market) AS mean_abnormal
    FROM lines l JOIN observed o ON o.symbol = l.symbol AND abs(o.n - l.n) <= 10
    GROUP BY ALL
)
