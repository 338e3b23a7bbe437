-- The deepest fall from a peak per symbol.
-- uses: stage_bars
WITH falls AS (
    SELECT symbol, trading_date, close,
           max(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS peak,
           1 - close / peak AS drawdown
    FROM stage_bars
    WHERE close > 0
), worst AS (
    SELECT symbol, max(drawdown) AS max_drawdown,
           arg_max(drawdown, trading_date) AS current_drawdown
    FROM falls
    GROUP BY symbol
), troughs AS (
    SELECT symbol, min(trading_date) AS trough_date, arg_min(peak, trading_date) AS top
    FROM falls JOIN worst USING (symbol)
    WHERE max_drawdown > 0 AND drawdown >= max_drawdown - 1e-12
    GROUP BY symbol
)
SELECT symbol, max_drawdown,
       max(trading_date) FILTER (trading_date < trough_date AND close = top) AS peak_date,
       trough_date,
       min(trading_date) FILTER (trading_date > trough_date AND close >= top) AS recovery_date,
       current_drawdown
FROM falls JOIN worst USING (symbol) LEFT JOIN troughs USING (symbol)
GROUP BY ALL
