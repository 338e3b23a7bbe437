-- What each moving-average rule earned per symbol.
-- uses: daily_returns
WITH ruled AS (
    SELECT *, unnest([5, 20, 50]) AS fast_bars, unnest([20, 50, 200]) AS slow_bars
    FROM daily_returns
), signals AS (
    SELECT *, coalesce(ticker_row_num >= slow_bars
                       AND avg(close) OVER (bars ROWS fast_bars - 1 PRECEDING)
                           - avg(close) OVER (bars ROWS slow_bars - 1 PRECEDING) > 1e-9,
                       false) AS signal
    FROM ruled
    WINDOW bars AS (PARTITION BY symbol, fast_bars ORDER BY trading_date)
), positions AS (
    SELECT *, lag(signal, 1, false) OVER bars AS held, lag(signal, 2, false) OVER bars AS was_held
    FROM signals
    WINDOW bars AS (PARTITION BY symbol, fast_bars ORDER BY trading_date)
)
SELECT symbol, fast_bars, slow_bars, count(*) FILTER (held) AS bars_held,
       count(*) FILTER (held AND NOT was_held) AS trades,
       coalesce(sum(log_return) FILTER (held), 0) AS rule_log_return,
       coalesce(sum(log_return), 0) AS hold_log_return
FROM positions
GROUP BY ALL
