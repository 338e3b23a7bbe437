-- Daily counts across all symbols.
-- uses: indicator_mart
SELECT *, (sum(advancers - decliners) OVER (ORDER BY trading_date))::BIGINT AS advance_decline_line
FROM (
    SELECT trading_date, count(*) AS symbols,
           count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners,
           count(*) FILTER (close - sma_50 > 1e-9) AS above_sma_50,
           count(*) FILTER (rsi_14 > 70) AS overbought,
           count(*) FILTER (rsi_14 < 30) AS oversold
    FROM indicator_mart
    GROUP BY trading_date
)
