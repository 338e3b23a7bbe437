-- How the facts over each new day's earliest record differ from those over its latest.
-- uses: earliest_records, latest_records
WITH with_earliest AS (
    FROM ohlcv_raw
    UNION ALL
    SELECT symbol, trading_date, open, high, low, close, volume, ''
    FROM earliest_records ANTI JOIN ohlcv_raw USING (symbol, trading_date)
), with_latest AS (
    FROM ohlcv_raw
    UNION ALL
    SELECT symbol, trading_date, open, high, low, close, volume, ''
    FROM latest_records ANTI JOIN ohlcv_raw USING (symbol, trading_date)
)
SELECT symbol, count(*) FILTER (kept.close <> corrected.close) AS corrected_closes,
       max(abs(kept.ema_20 - corrected.ema_20)) AS largest_ema_20_error,
       max(abs(kept.rsi_14 - corrected.rsi_14)) AS largest_rsi_14_error,
       count(*) FILTER ((kept.rsi_14 > 70) <> (corrected.rsi_14 > 70)
                        OR (kept.rsi_14 < 30) <> (corrected.rsi_14 < 30)) AS wrong_zones
FROM facts_of(with_earliest) kept JOIN facts_of(with_latest) corrected USING (symbol, trading_date)
GROUP BY symbol
HAVING corrected_closes > 0
