-- The monthly portfolio of up-trending symbols, valued on every session.
-- uses: indicator_mart, total_return_closes
WITH sessions AS (
    SELECT trading_date, total_return_close AS price,
           min(trading_date) OVER (PARTITION BY date_trunc('month', trading_date)) AS rebalanced
    FROM total_return_closes WHERE symbol = 'BNCHMK'
), steps AS (
    SELECT *, lag(rebalanced) OVER (ORDER BY trading_date) AS bought FROM sessions
), weights AS (
    SELECT symbol, trading_date AS bought, total_return_close AS cost,
           1 / volatility_20d / sum(1 / volatility_20d) OVER (PARTITION BY trading_date) AS weight
    FROM indicator_mart JOIN total_return_closes USING (symbol, trading_date)
    WHERE symbol != 'BNCHMK' AND volatility_20d > 0.0001 AND sma_20 - sma_50 > 1e-9
      AND trading_date IN (SELECT rebalanced FROM sessions)
), worths AS (
    SELECT symbol, held.trading_date, weight * total_return_close / cost AS worth
    FROM (FROM steps JOIN weights USING (bought)) held
    ASOF JOIN total_return_closes USING (symbol, trading_date)
), trades AS (
    SELECT bought AS trading_date, sum(abs(coalesce(weight, 0) - coalesce(share, 0))) AS traded
    FROM weights FULL JOIN (
        SELECT symbol, trading_date AS bought,
               worth / sum(worth) OVER (PARTITION BY trading_date) AS share
        FROM worths WHERE trading_date IN (SELECT rebalanced FROM sessions)
    ) USING (symbol, bought)
    GROUP BY ALL
), days AS (
    SELECT s.*, coalesce(traded, 0) AS turnover, trading_date = rebalanced AS is_rebalance,
           (SELECT coalesce(sum(worth), 1) FROM worths w WHERE w.trading_date = s.trading_date)
               AS growth
    FROM steps s LEFT JOIN trades USING (trading_date)
), changes AS (
    SELECT *, growth * (1 - 0.001 * turnover)
              / lag(if(is_rebalance, 1, growth), 1, 1) OVER (ORDER BY trading_date) AS change
    FROM days
)
SELECT trading_date, (SELECT count(*) FROM weights w WHERE w.bought = rebalanced) AS holdings,
       turnover, product(change) OVER (ORDER BY trading_date) AS portfolio_value,
       price / first(price) OVER (ORDER BY trading_date) AS benchmark_value
FROM changes
