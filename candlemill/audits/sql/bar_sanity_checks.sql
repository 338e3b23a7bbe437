-- The plausibility rules that each staged bar breaks.
-- uses: stage_bars
SELECT * FROM (
    SELECT symbol, trading_date, unnest([
        CASE WHEN open + high + low + close + volume IS NULL THEN 'missing_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN open > high OR open < low OR close > high OR close < low THEN 'outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN isodow(trading_date) > 5 THEN 'weekend' END
    ]) AS rule
    FROM stage_bars
)
WHERE rule IS NOT NULL
