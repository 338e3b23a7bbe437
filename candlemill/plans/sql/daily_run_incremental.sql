-- The facts once the incremental responses are loaded.
-- uses: ingest_incremental
WITH loaded AS (FROM ohlcv_raw UNION ALL FROM ingest_incremental)
FROM facts_of(loaded)
