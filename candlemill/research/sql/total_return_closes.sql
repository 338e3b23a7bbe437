-- Closes restated for the recorded splits and dividends, and those splits against detected ones.
-- uses: stage_bars, split_adjusted_closes
WITH priced AS (
    SELECT symbol, trading_date, close,
           lag(trading_date) OVER (PARTITION BY symbol ORDER BY trading_date) AS earlier_date
    FROM stage_bars WHERE close > 0
), notices AS (
    FROM corporate_actions
    QUALIFY row_number() OVER (
        PARTITION BY symbol, effective_date ORDER BY recorded_at DESC, action_id DESC) = 1
), events AS (
    SELECT p.symbol, trading_date, close,
           product(if(isfinite(split_factor) AND split_factor > 0, split_factor, 1))
               AS recorded_factor,
           sum(if(isfinite(dividend) AND dividend > 0, dividend, 0)) AS dividend
    FROM priced p
    LEFT JOIN notices n
        ON n.symbol = p.symbol AND effective_date > earlier_date AND effective_date <= trading_date
    GROUP BY p.symbol, trading_date, close
)
SELECT e.*, e.close / coalesce(product(recorded_factor) OVER later, 1) AS adjusted_close,
       e.close / coalesce(product(recorded_factor * (1 + dividend / e.close)) OVER later, 1)
           AS total_return_close,
       coalesce(split_factor, 1) AS detected_factor,
       CASE WHEN greatest(abs(recorded_factor - 1), abs(detected_factor - 1)) <= 1e-9 THEN 'none'
            WHEN abs(recorded_factor - detected_factor) <= 1e-9 THEN 'confirmed'
            WHEN abs(recorded_factor - 1) <= 1e-9 THEN 'unrecorded'
            WHEN abs(detected_factor - 1) <= 1e-9 THEN 'undetected'
            ELSE 'differs' END AS split_check
FROM events e LEFT JOIN split_adjusted_closes USING (symbol, trading_date)
WINDOW later AS (
    PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
