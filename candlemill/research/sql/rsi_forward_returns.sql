-- The returns that followed each tenth of the RSI scale.
-- uses: indicator_mart
SELECT sector, least(floor(round(rsi_14, 6) / 10), 9)::INTEGER AS rsi_bucket, horizon_bars,
       count(*) AS observations, avg(ln(later / close)) AS mean_return,
       avg((later > close)::INTEGER) AS share_up
FROM (
    SELECT *, lead(close, horizon_bars) OVER (
                  PARTITION BY symbol, horizon_bars ORDER BY trading_date) AS later
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon_bars FROM indicator_mart)
)
WHERE rsi_14 IS NOT NULL AND close > 0 AND later > 0
GROUP BY ALL
