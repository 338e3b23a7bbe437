-- The raw table with the backfilled symbols' rows exchanged.
-- uses: fetched_histories
SELECT *, false AS reseeded FROM ohlcv_raw ANTI JOIN fetched_histories USING (symbol)
UNION ALL
SELECT *, true FROM fetched_histories
