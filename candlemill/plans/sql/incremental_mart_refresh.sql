-- The fact rows that the unseen fetched days add or restate, recomputed from scratch.
-- uses: earliest_records, listed
WITH unseen AS (
    SELECT symbol, trading_date, open, high, low, close, volume, sector
    FROM earliest_records JOIN listed USING (symbol)
    ANTI JOIN ohlcv_raw USING (symbol, trading_date)
), loaded AS (FROM ohlcv_raw UNION ALL FROM unseen)
SELECT facts.*, unseen.symbol IS NOT NULL AS is_new
FROM facts_of(loaded) facts LEFT JOIN unseen USING (symbol, trading_date)
QUALIFY bool_or(is_new) OVER (PARTITION BY symbol ORDER BY trading_date)
