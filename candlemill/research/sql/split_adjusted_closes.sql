-- Splits and the closes restated for all later ones.
-- uses: stage_bars
WITH priced AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS earlier
    FROM stage_bars
    WHERE open > 0 AND close > 0
), splits AS (
    SELECT symbol, trading_date, close, coalesce(list_filter(
        [2, 3, 4, 0.1]::DOUBLE[],
        lambda f: abs(ln(f * open / earlier)) < 0.1 AND abs(ln(f * close / earlier)) < 0.1
    )[1], 1) AS split_factor
    FROM priced
)
SELECT *, close / coalesce(product(split_factor) OVER (
              PARTITION BY symbol ORDER BY trading_date
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjusted_close
FROM splits
