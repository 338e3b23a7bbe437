-- The hedge ratio of each symbol against each of its peers, and how their spread reverts.
-- uses: correlated_peers, total_return_closes
WITH logs AS (
    SELECT p.symbol, peer, a.trading_date,
           ln(a.total_return_close) AS y, ln(b.total_return_close) AS x
    FROM correlated_peers p
    JOIN total_return_closes a ON a.symbol = p.symbol
    JOIN total_return_closes b ON b.symbol = peer AND b.trading_date = a.trading_date
), lines AS (
    SELECT symbol, peer, count(*) AS n, stddev_samp(x) AS movement,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM logs GROUP BY ALL
), spreads AS (
    SELECT *, y - intercept - slope * x AS spread,
           lag(spread) OVER (PARTITION BY symbol, peer ORDER BY trading_date) AS p
    FROM logs JOIN lines USING (symbol, peer)
    WHERE n >= 3 AND movement > 1e-6
), fits AS (
    SELECT symbol, peer, sum(p * (spread - p)) / sum(p * p) AS reversion,
           arg_max(spread, trading_date) / stddev_samp(spread) AS z_score
    FROM spreads GROUP BY ALL HAVING stddev_samp(spread) > 1e-6
), errors AS (
    SELECT symbol, peer, slope AS hedge_ratio, reversion, z_score,
           sqrt(sum((spread - p - reversion * p) ** 2) / ((count(*) - 2) * sum(p * p))) AS error
    FROM spreads JOIN fits USING (symbol, peer) GROUP BY ALL
)
SELECT symbol, peer, coalesce(n, 0) AS price_days, hedge_ratio, reversion,
       CASE WHEN error >= 1e-9 THEN reversion / error END AS t_statistic,
       CASE WHEN reversion > -0.999 AND reversion < -1e-6 THEN -ln(2) / ln(1 + reversion) END
           AS half_life,
       z_score
FROM correlated_peers LEFT JOIN lines USING (symbol, peer) LEFT JOIN errors USING (symbol, peer)
